-- The Kendall test of each `series` in the relation `points` (series, block, t, y), by listing all pairs.
WITH blocks AS (
    SELECT series, block, count(y) AS size,
           CASE WHEN count(DISTINCT t) FILTER (WHERE y IS NOT NULL) < size THEN 'repeated_year'
                WHEN size < 4 THEN 'too_short' ELSE 'ok' END AS status
    FROM points GROUP BY series, block
),
used AS MATERIALIZED (SELECT * FROM points JOIN blocks USING (series, block) WHERE status = 'ok' AND y IS NOT NULL),
pairs AS MATERIALIZED (
    SELECT series, a.t AS i, b.t AS j, CASE WHEN round(a.y, 9) = round(b.y, 9) THEN 0 ELSE b.y - a.y END AS change
    FROM used a JOIN used b USING (series, block)
),
scores AS (
    SELECT series, sum(sign(change))::BIGINT AS statistic, median(change / (j::DOUBLE - i)) AS slope,
           statistic / count(*) AS tau
    FROM pairs WHERE i < j GROUP BY series
),
ties AS (
    SELECT series, sum(c * (c - 1) * (2 * c + 5)) AS tied
    FROM (SELECT series, count(*) AS c FROM used GROUP BY series, block, round(y, 9)) GROUP BY series
),
signs AS (SELECT series, i, j, sum(sign(change)) AS s FROM pairs GROUP BY ALL),
covariances AS (
    SELECT series, sum(squares / 2 + r * r) / 3 AS with_covariance, count(*) AS n_times
    FROM (SELECT series, sum(s * s) AS squares, sum(s) AS r FROM signs GROUP BY series, i) GROUP BY series
),
totals AS (
    SELECT series, sum(size)::BIGINT AS n, min(status) AS status,
           count(*) FILTER (WHERE status = 'ok') AS n_blocks, count(*) FILTER (WHERE status <> 'ok') AS n_skipped,
           sum(size * (size - 1) * (2 * size + 5)) FILTER (WHERE status = 'ok') AS untied
    FROM blocks GROUP BY series
),
tested AS (
    SELECT series, n, status, n_blocks, n_skipped, statistic, slope, tau, (untied - tied) / 18 AS variance,
           CASE WHEN n_blocks >= 2 AND n_times >= 10 THEN with_covariance END AS variance_corrected
    FROM totals LEFT JOIN scores USING (series) LEFT JOIN ties USING (series) LEFT JOIN covariances USING (series)
),
distances AS (
    SELECT *, list_transform([variance, variance_corrected],
                  lambda v: CASE WHEN statistic = 0 THEN 0 * v ELSE (abs(statistic) - 1) / sqrt(2 * v) END) AS xs
    FROM tested
),
-- erfc by its power series near 0 and by its continued fraction further out.
tails AS (
    SELECT * EXCLUDE xs, list_transform(xs, lambda x: CASE
        WHEN x < 2
        THEN 1 - exp(-x * x) * list_sum(list_transform(range(50), lambda k: pow(x, 2 * k + 1) / gamma(k + 1.5)))
        ELSE exp(-x * x) / sqrt(pi()) / list_reduce(range(80, 0, -1)::DOUBLE[], lambda rest, k: x + k / 2 / rest, x)
    END) AS ps
    FROM distances
),
labelled AS (
    SELECT *,
           list_transform(ps, lambda p: CASE WHEN p <= 0.0001 THEN '****' WHEN p <= 0.001 THEN '***'
               WHEN p <= 0.01 THEN '**' WHEN p <= 0.05 THEN '*' WHEN p > 0.05 THEN 'ns' END) AS labels,
           CASE WHEN round(slope, 10) = 0 THEN 1 ELSE pow(10, 3 - floor(log10(abs(round(slope, 10))))) END AS unit
    FROM tails
)
SELECT series.*, * EXCLUDE (series, ps, labels, unit),
       ps[1] AS p_value, labels[1] AS stars, ps[2] AS p_corrected, labels[2] AS stars_corrected,
       struct_pack(p_value := round_even(round(ps[1] * 1e4, 6), 0) / 1e4,
                   slope := round_even(round(slope * 1e4, 6), 0) / 1e4,
                   tau := round_even(round(tau * 1e4, 6), 0) / 1e4) AS published,
       round_even(round(round(slope, 10) * unit, 9), 0) / unit AS significant_slope
FROM labelled
