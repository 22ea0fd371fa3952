WITH regions AS (
    SELECT station_id, region_name FROM station_lists
    WHERE list_name = 'region' QUALIFY line_no = min(line_no) OVER (PARTITION BY station_id)
)
SELECT region_name, variable_id, count(*) AS n_series,
       count(*) FILTER (WHERE direction = 1) AS n_rising, count(*) FILTER (WHERE direction = -1) AS n_falling,
       count(*) FILTER (WHERE direction = 0) AS n_no_trend, count(*) FILTER (WHERE direction IS NULL) AS n_undecided,
       median(slope) AS median_slope
FROM ${merge_status_deliveries} LEFT JOIN regions ON station_id = water_id
WHERE delivery = 'river' GROUP BY ALL
