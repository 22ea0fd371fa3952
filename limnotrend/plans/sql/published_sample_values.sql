WITH annual AS (
    SELECT 'lake_chemistry' AS theme, * FROM ${lake_chemistry_annual}
    UNION ALL BY NAME
    SELECT 'lake_phytoplankton' AS theme, * FROM ${lake_phytoplankton_annual}
    UNION ALL BY NAME
    SELECT 'river_chemistry' AS theme, 0 AS regional, * FROM ${river_chemistry_annual}
)
SELECT theme, station_id AS water_id, 'Station' AS category, variable_id, year, value,
       NULL::DOUBLE AS standard_error, n, regional
FROM (SELECT struct_pack(station, north, east) AS site, * FROM annual)
JOIN ${sample_identities} USING (theme, site, regional)
LEFT JOIN codebook ON variable_name = variable
WHERE variable_id IS NOT NULL OR theme = 'lake_phytoplankton'
