SELECT river_loads.* EXCLUDE (load_year, mean_flow) REPLACE (coalesce(new_value, station) AS station),
       load_year AS year, CASE WHEN isfinite(mean_flow) THEN mean_flow END AS flow
FROM river_loads LEFT JOIN ${rules_in_effect} ON rule_set = 'mouth_name' AND old_value = river_loads.station
WHERE load_year IS NOT NULL AND river_loads.station IS NOT NULL
  AND river_loads.station NOT IN (SELECT old_value FROM corrections WHERE rule_set = 'mouth_drop')
