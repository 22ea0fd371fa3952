WITH annual AS (
    SELECT 'lake_fish' AS theme, * EXCLUDE n_years FROM ${lake_fish_annual}
    UNION ALL
    SELECT 'river_fish', * FROM ${river_fish_annual}
)
SELECT theme, water_id, 'Station' AS category, variable_id, year, value,
       NULL::DOUBLE AS standard_error, n, 0 AS regional,
       variable NOT IN ('lake_species', 'river_species') AND variable_id IS NOT NULL AND NOT hidden AS has_trend
FROM annual JOIN ${fish_identities} USING (theme, station, north, east)
LEFT JOIN codebook ON variable_name = variable
