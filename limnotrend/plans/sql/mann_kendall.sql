WITH points AS (
    SELECT struct_pack(sea_area, basin, station) AS series, 0 AS block, load_year AS t, mean_flow AS y
    FROM river_loads WHERE load_year IS NOT NULL AND isfinite(mean_flow)
)
SELECT sea_area, basin, station, n, status, statistic, variance, p_value, slope, tau, stars FROM ${kendall_tests}
