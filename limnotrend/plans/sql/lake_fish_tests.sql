WITH points AS (
    SELECT struct_pack(station, north, east, variable) AS series, 0 AS block, year AS t, value AS y
    FROM ${lake_fish_annual}
)
SELECT station, north, east, variable, n, statistic, published.*, stars FROM ${kendall_tests}
