WITH points AS (
    SELECT struct_pack(station, north, east, variable, regional) AS series, 0 AS block, year AS t, value AS y
    FROM ${lake_chemistry_annual}
)
SELECT station, north, east, variable, regional, n, status, statistic,
       published.p_value, significant_slope AS slope, published.tau, stars
FROM ${kendall_tests}
