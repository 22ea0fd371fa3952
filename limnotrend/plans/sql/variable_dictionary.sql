WITH tested AS (
    SELECT 'lake_chemistry' AS theme, variable FROM ${lake_chemistry_tests}
    UNION ALL SELECT 'lake_phytoplankton', variable FROM ${lake_phytoplankton_tests}
    UNION ALL SELECT 'river_chemistry', variable FROM ${river_chemistry_tests}
    UNION ALL SELECT 'river_mouth_load', variable FROM ${river_mouth_load_tests}
    UNION ALL SELECT 'lake_fish', variable FROM ${lake_fish_tests}
    UNION ALL SELECT 'river_fish', variable FROM ${river_fish_tests}
)
SELECT theme, variable, n_series, codebook.variable_id, topic, unit_name, explanation
FROM (SELECT theme, variable, count(*) AS n_series FROM tested GROUP BY ALL)
LEFT JOIN codebook ON variable_name = variable
LEFT JOIN variable_metadata ON variable_metadata.variable_id IS NOT DISTINCT FROM codebook.variable_id
