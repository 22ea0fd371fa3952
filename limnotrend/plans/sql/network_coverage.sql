SELECT water, sample_year AS year, regional, count(*) AS n_rows, count(DISTINCT (station, north, east)) AS n_sites,
       count(DISTINCT (station, north, east, sample_date)) AS n_visits, count(DISTINCT sample_id) AS n_samples
FROM (SELECT 'lake' AS water, * FROM ${lake_values} UNION ALL BY NAME SELECT 'river' AS water, * FROM ${river_values})
GROUP BY ALL
