WITH summer AS (
    SELECT station, north, east, sample_year AS year, regional, biovolume, cyanobacteria,
           CASE WHEN max_depth <= 2 THEN chlorophyll END AS chlorophyll
    FROM ${lake_samples}
    WHERE sample_month IN (7, 8) AND sample_year IS NOT NULL
),
dated AS (FROM summer UNPIVOT (value FOR variable IN (chlorophyll, biovolume, cyanobacteria)))
SELECT station, north, east, variable, year, regional, favg(value) AS value, count(*) AS n
FROM ${long_period_rows} WHERE last_year >= 2015 GROUP BY ALL
