WITH dated AS (
    SELECT station, north, east, measure AS variable, sample_year AS year
    FROM ${lake_cells} WHERE value IS NOT NULL AND sample_year IS NOT NULL
)
SELECT station, north, east, variable AS measure, count(*) AS n_years, max(period) AS n_periods,
       max(period_years) AS longest_period, max(year) AS last_year, max(period_years) >= 10 AS eligible
FROM ${year_periods} GROUP BY ALL
