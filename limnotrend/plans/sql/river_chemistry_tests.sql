SELECT station, north, east, variable, p_corrected IS NOT NULL AS corrected, statistic,
       round_even(round(coalesce(p_corrected, p_value) * 1e4, 6), 0) / 1e4 AS p_value,
       published.slope, published.tau, coalesce(stars_corrected, stars) AS stars
FROM ${river_kendall_tests}
