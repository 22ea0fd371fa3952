SELECT station, north, east, variable, year, CASE WHEN abs(avg(value)) < 1e-12 THEN 0 ELSE avg(value) END AS value,
       sum(n)::BIGINT AS n, n_years
FROM ${river_monthly_means} GROUP BY ALL
