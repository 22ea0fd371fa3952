WITH points AS (
    SELECT struct_pack(variable) AS series, struct_pack(sea_area, basin, station) AS block, year AS t, normalised AS y
    FROM ${flow_normalise_linear}
)
SELECT variable, n_blocks, n_skipped, statistic, published.*, stars FROM ${kendall_tests}
