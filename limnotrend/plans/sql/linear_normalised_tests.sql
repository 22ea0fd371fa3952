WITH standard AS (
    WITH tests AS (FROM ${river_mouth_load_tests})
    SELECT struct_pack(sea_area, basin, station, variable) AS mouth_series, direction AS standard_direction
    FROM ${with_direction}
),
points AS (
    SELECT struct_pack(sea_area, basin, station, variable) AS series, 0 AS block, year AS t, normalised AS y
    FROM ${flow_normalise_linear}
),
tests AS (SELECT sea_area, basin, station, variable, n, status, statistic, published.*, stars FROM ${kendall_tests})
SELECT * EXCLUDE mouth_series, direction IS DISTINCT FROM standard_direction AS differs
FROM ${with_direction} LEFT JOIN standard ON mouth_series = struct_pack(sea_area, basin, station, variable)
