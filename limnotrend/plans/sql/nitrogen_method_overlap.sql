WITH methods AS (
    SELECT water, sample_year AS year, tot_n_tnb, kjeldahl_n + no2_no3_n AS kjeldahl, tot_n_ps AS persulphate
    FROM (SELECT 'lake' AS water, * FROM ${lake_values}
          UNION ALL BY NAME SELECT 'river' AS water, * FROM ${river_values})
)
SELECT water, method, year, count(*) AS n_pairs, avg(older) AS mean_old, avg(tot_n_tnb) AS mean_new,
       median(tot_n_tnb / older) AS median_ratio
FROM methods UNPIVOT (older FOR method IN (kjeldahl, persulphate))
WHERE year IS NOT NULL AND older > 0 AND tot_n_tnb > 0 GROUP BY ALL
