WITH tests AS (
    SELECT 'lake_chemistry' AS theme, * FROM ${lake_chemistry_tests}
    UNION ALL BY NAME
    SELECT 'lake_phytoplankton' AS theme, * FROM ${lake_phytoplankton_tests}
    UNION ALL BY NAME
    SELECT 'river_chemistry' AS theme, * FROM ${river_chemistry_tests}
)
SELECT theme, station_id AS water_id, 'Station' AS category, variable_id, direction, p_value, slope
FROM (SELECT struct_pack(station, north, east) AS site, * FROM ${with_direction})
JOIN (SELECT DISTINCT * EXCLUDE regional FROM ${sample_identities}) USING (theme, site)
LEFT JOIN codebook ON variable_name = variable
