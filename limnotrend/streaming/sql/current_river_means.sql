WITH results AS (
    SELECT DISTINCT station, north, east, measure, sample_year AS year, sample_month AS month, sample_id, result
    FROM ${river_values} UNPIVOT (result FOR measure IN (
        no2_no3_n, nh4_n, kjeldahl_n, tot_n_tnb, tot_n_ps, tot_p, po4_p, toc, alk_acid, si, so4, ph, abs_420))
    WHERE sample_year IS NOT NULL AND sample_month BETWEEN 1 AND 12 AND max_depth <= 2
)
SELECT station, north, east, measure, year, month,
       CASE WHEN abs(avg(result)) < 1e-12 THEN 0 ELSE avg(result) END AS value, count(*) AS n
FROM results GROUP BY ALL
