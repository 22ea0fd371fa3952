WITH limited AS (
    SELECT *, max(number) FILTER (WHERE state = 'below_limit')
                  OVER (PARTITION BY station, north, east, measure) AS highest_limit
    FROM ${lake_cells} WHERE value IS NOT NULL AND sample_year IS NOT NULL
),
years AS (
    SELECT station, north, east, measure, sample_year AS year, highest_limit, count(*) AS n,
           count(*) FILTER (WHERE value < highest_limit) AS n_replaced, favg(value) AS own,
           favg(CASE WHEN value < highest_limit THEN highest_limit / 2 ELSE value END) AS common
    FROM limited GROUP BY ALL
)
SELECT * EXCLUDE (own, common), CASE WHEN abs(own) < 1e-12 THEN 0 ELSE own END AS own_limit_mean,
       CASE WHEN abs(common) < 1e-12 THEN 0 ELSE common END AS common_limit_mean
FROM years
