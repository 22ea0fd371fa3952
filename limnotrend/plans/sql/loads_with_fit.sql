WITH logs AS (
    SELECT *, CASE WHEN value > 0 AND flow > 0 THEN flow END AS q, log10(q) AS x,
           CASE WHEN q IS NOT NULL THEN ln(1000 * value) END AS y
    FROM ${load_values}
),
lines AS (
    SELECT *, count(q) OVER series AS n, avg(q) OVER series AS long_term_flow,
           count(q) OVER series >= 3 AND min(q) OVER series < max(q) OVER series AS has_fit,
           CASE WHEN has_fit THEN regr_intercept(y, x) OVER series END AS intercept,
           CASE WHEN has_fit THEN regr_slope(y, x) OVER series END AS slope
    FROM logs
    WINDOW series AS (PARTITION BY sea_area, basin, station, variable)
)
SELECT *, sum(pow(y - intercept - slope * x, 2)) OVER (PARTITION BY sea_area, basin, station, variable) / (n - 2) AS mse
FROM lines
