WITH tests AS (FROM ${river_mouth_load_tests})
SELECT station, station_id AS water_id, 'Flodmynning' AS category, variable_id, direction, p_value, slope
FROM ${with_direction}
LEFT JOIN (FROM station_lists WHERE list_name = 'mouth') USING (station)
LEFT JOIN codebook ON variable_name = variable
