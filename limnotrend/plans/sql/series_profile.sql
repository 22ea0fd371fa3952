WITH dated AS (SELECT station, north, east, variable, year, favg(value) AS value FROM ${lake_fish_values} GROUP BY ALL),
both_kinds AS (
    SELECT station, north, east, variable, year AS any_year FROM dated
    UNION ALL BY NAME
    SELECT station, north, east, variable, year, value FROM ${long_period_rows}
),
facts AS (
    SELECT station, north, east, variable, count(any_year) AS n_years, count(year) AS kept_years,
           max(year) AS last_kept_year, var_samp(value) AS spread, count(DISTINCT round(value, 9)) = 1 AS constant
    FROM both_kinds GROUP BY ALL
)
SELECT * EXCLUDE (spread, constant), CASE WHEN constant THEN 0 ELSE spread END AS variance,
       CASE WHEN kept_years = 0 THEN 'too_short' WHEN last_kept_year < 2015 THEN 'inactive'
            WHEN constant THEN 'constant' ELSE 'smooth' END AS outcome,
       CASE WHEN outcome = 'smooth' THEN kept_years - 2 END::INTEGER AS basis_size
FROM facts
