WITH fish AS (FROM river_fish QUALIFY line_no = min(line_no) OVER (PARTITION BY water_body_id)),
stacked AS (
    SELECT 'list' AS origin, station_id, station, water_body_id, lon, lat FROM station_lists WHERE list_name = 'river'
    UNION ALL
    SELECT 'fish', station_id, station, water_body_id, lon, lat FROM fish
    WHERE station_id IS NOT NULL
      AND station_id NOT IN (SELECT old_value FROM corrections WHERE rule_set = 'river_fish_drop')
)
SELECT stacked.* REPLACE (coalesce(new_value, station) AS station)
FROM stacked LEFT JOIN ${rules_in_effect} ON rule_set = 'river_name' AND old_value = stacked.station
