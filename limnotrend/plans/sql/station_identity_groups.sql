WITH RECURSIVE sightings AS (
    SELECT station_id, water_body_id, station, north, east FROM lake_chemistry WHERE station_id IS NOT NULL
    UNION
    SELECT station_id, water_body_id, station, north, east FROM lake_fish WHERE station_id IS NOT NULL
),
rules AS (
    SELECT old_value, coalesce(new_value, old_value) AS new_value
    FROM corrections WHERE rule_set IN ('lake_id', 'lake_fish_id')
),
links AS (
    SELECT station_id AS one, station_id AS other FROM sightings
    UNION SELECT a.station_id, b.station_id FROM sightings a JOIN sightings b USING (water_body_id)
    UNION SELECT a.station_id, b.station_id FROM sightings a JOIN sightings b USING (station, north, east)
    UNION SELECT old_value, new_value FROM rules
    UNION SELECT new_value, old_value FROM rules
),
reachable (station_id, reached) AS (
    SELECT one, one FROM links
    UNION
    SELECT station_id, other FROM reachable JOIN links ON one = reached
)
SELECT station_id, min(reached) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
