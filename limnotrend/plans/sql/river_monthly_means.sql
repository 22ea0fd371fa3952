SELECT station, north, east, variable, year, month,
       CASE WHEN abs(favg(value)) < 1e-12 THEN 0 ELSE favg(value) END AS value, count(*) AS n, n_years
FROM ${analysed_river_observations} GROUP BY ALL
