WITH points AS (
    SELECT struct_pack(station, north, east, variable) AS series, month AS block, year AS t, value AS y
    FROM ${river_monthly_means}
)
FROM ${kendall_tests}
