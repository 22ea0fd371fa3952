WITH delivered AS (
    SELECT 'lake_fish' AS theme, station, north, east, station_id, water_body_id FROM lake_fish
    UNION ALL
    SELECT 'river_fish', station, north, east, station_id, water_body_id FROM river_fish
),
corrected AS (
    SELECT DISTINCT theme, station, north, east, coalesce(new_value, station_id) AS water_id, water_body_id
    FROM delivered LEFT JOIN ${rules_in_effect} ON rule_set = theme || '_id' AND old_value = station_id
)
SELECT *,
       theme = 'lake_fish' AND EXISTS (FROM corrections WHERE rule_set = 'hide_lake' AND old_value = water_id) AS hidden
FROM corrected
