WITH dated AS (FROM ${lake_fish_values})
SELECT station, north, east, variable, year, favg(value) AS value, count(*) AS n, n_years
FROM ${long_period_rows} WHERE last_year >= 2015 GROUP BY ALL
