WITH points AS (
    SELECT struct_pack(sea_area, variable) AS series, struct_pack(basin, station) AS block, year AS t, normalised AS y
    FROM ${flow_normalise} WHERE normalised IS NOT NULL
)
SELECT sea_area, variable, n_blocks, n_skipped, statistic, published.*, stars FROM ${kendall_tests}
