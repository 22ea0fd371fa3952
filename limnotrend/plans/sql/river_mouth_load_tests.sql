WITH points AS (
    SELECT struct_pack(sea_area, basin, station, variable) AS series, 0 AS block, year AS t, normalised AS y
    FROM ${flow_normalise}
    UNION ALL
    SELECT struct_pack(sea_area, basin, station, variable), 0, year, value FROM ${flow_values}
)
SELECT sea_area, basin, station, variable, n, status, statistic, published.*, stars FROM ${kendall_tests}
