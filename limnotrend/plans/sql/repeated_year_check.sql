WITH catches AS (
    SELECT 'lake_fish' AS theme, station, north, east, survey_year, line_no,
           [npue_total, npue_perch, npue_pike, npue_roach, npue_char, lake_species] AS results
    FROM lake_fish
    UNION ALL
    SELECT 'river_fish', station, north, east, survey_year, line_no,
           [salmon_density, trout_density, total_density, river_species]
    FROM river_fish
)
SELECT theme, station, north, east, survey_year AS year, count(*) AS n_rows,
       count(DISTINCT list_transform(results, lambda x: CASE WHEN NOT isnan(x) THEN x + 0 END)) AS n_versions,
       min(line_no) AS first_line
FROM catches
WHERE station IS NOT NULL AND north IS NOT NULL AND east IS NOT NULL AND survey_year IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
