WITH lakes AS (
    SELECT DISTINCT struct_pack(station, north, east) AS site, site_id, station_id, water_body_id, regional
    FROM ${lake_samples}
)
SELECT 'lake_chemistry' AS theme, * FROM lakes
UNION ALL
SELECT 'lake_phytoplankton', * FROM lakes
UNION ALL
SELECT DISTINCT 'river_chemistry', struct_pack(station, north, east), site_id, station_id, water_body_id, 0
FROM ${analysed_river_observations}
