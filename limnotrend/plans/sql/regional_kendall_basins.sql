WITH points AS (
    SELECT struct_pack(sea_area, basin, variable) AS series, station AS block, year AS t, normalised AS y
    FROM ${flow_normalise} WHERE normalised IS NOT NULL
)
SELECT sea_area, basin, variable, n_blocks, n_skipped, statistic, published.*, stars FROM ${kendall_tests}
