WITH tests AS (
    SELECT 'lake_fish' AS theme, * FROM ${lake_fish_tests} UNION ALL SELECT 'river_fish', * FROM ${river_fish_tests}
),
labelled AS (
    SELECT *, variable NOT IN ('lake_species', 'river_species') AND variable_id IS NOT NULL AS shown
    FROM ${with_direction} JOIN ${fish_identities} USING (theme, station, north, east)
    LEFT JOIN codebook ON variable_name = variable
)
SELECT theme, water_id, 'Station' AS category, variable_id, CASE WHEN shown THEN direction END AS direction,
       CASE WHEN shown AND NOT hidden THEN p_value END AS p_value,
       CASE WHEN shown AND NOT hidden THEN slope END AS slope
FROM labelled
