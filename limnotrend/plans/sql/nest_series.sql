SELECT station, north, east, variable, count(*) AS n_points, list(year ORDER BY year, month) AS years,
       list(month ORDER BY year, month) AS months, list(value ORDER BY year, month) AS means
FROM ${river_monthly_means} GROUP BY ALL
