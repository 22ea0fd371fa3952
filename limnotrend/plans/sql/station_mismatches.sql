WITH sources AS (FROM ${river_station_sources})
SELECT coalesce(l.water_body_id, f.water_body_id) AS water_body_id, coalesce(l.station_id, f.station_id) AS station_id,
       l.station AS list_station, f.station AS fish_station,
       CASE WHEN l.origin IS NULL THEN 'fish' WHEN f.origin IS NULL THEN 'list' ELSE 'both' END AS found_in,
       found_in = 'both' AND l.station IS DISTINCT FROM f.station AS name_differs
FROM (FROM sources WHERE origin = 'list') l
FULL JOIN (FROM sources WHERE origin = 'fish') f
       ON l.water_body_id IS NOT DISTINCT FROM f.water_body_id AND l.station_id IS NOT DISTINCT FROM f.station_id
