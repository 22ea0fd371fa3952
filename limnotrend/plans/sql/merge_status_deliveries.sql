SELECT DISTINCT split_part(theme, '_', 1) AS delivery, * EXCLUDE theme
FROM (FROM ${export_sample_status} UNION ALL FROM ${export_fish_status})
