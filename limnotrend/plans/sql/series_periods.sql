WITH dated AS (
    SELECT station, north, east, '' AS variable, sample_year AS year FROM lake_chemistry WHERE sample_year IS NOT NULL
),
periods AS (
    SELECT station, north, east, period::INTEGER AS period, min(year) AS first_year, max(year) AS last_year,
           count(DISTINCT year) AS n_years, count(*) AS n_rows
    FROM dated JOIN (SELECT struct_pack(station, north, east, year) AS site_year, period FROM ${year_periods})
      ON site_year = struct_pack(station, north, east, year)
    GROUP BY ALL
)
SELECT *, CASE WHEN n_years >= 10
               THEN row_number() OVER (PARTITION BY station, north, east, n_years >= 10 ORDER BY period)::INTEGER
          END AS kept_period
FROM periods
