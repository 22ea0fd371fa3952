SELECT station, north, east, variable, n_blocks::INTEGER AS n_blocks, statistic, variance, variance_corrected,
       p_value AS p_plain, p_corrected, slope, tau
FROM ${river_kendall_tests}
