WITH dated AS (
    SELECT station, north, east, variable, survey_year AS year, value
    FROM river_fish UNPIVOT (value FOR variable IN (salmon_density, trout_density, total_density, river_species))
    WHERE isfinite(value) AND value <> 0
      AND station IS NOT NULL AND north IS NOT NULL AND east IS NOT NULL AND survey_year IS NOT NULL
)
SELECT station, north, east, variable, year, favg(value) AS value, count(*) AS n
FROM ${long_period_rows} WHERE last_year >= 2015 GROUP BY ALL
