SELECT station, north, east, variable, survey_year AS year, value
FROM lake_fish UNPIVOT (value FOR variable IN (npue_total, npue_perch, npue_pike, npue_roach, npue_char, lake_species))
WHERE isfinite(value) AND station IS NOT NULL AND north IS NOT NULL AND east IS NOT NULL AND survey_year IS NOT NULL
