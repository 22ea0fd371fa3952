WITH seasons AS (
    SELECT station, north, east, variable, year, regional, season, n_years, favg(value) AS mean, count(*) AS n
    FROM ${analysed_lake_observations} GROUP BY ALL
)
SELECT station, north, east, variable, year, regional,
       CASE WHEN abs(avg(mean)) < 1e-12 THEN 0 ELSE avg(mean) END AS value, sum(n)::BIGINT AS n, n_years
FROM seasons GROUP BY ALL
