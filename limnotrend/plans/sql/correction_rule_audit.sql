WITH rules AS (
    FROM corrections WHERE new_value IS NOT NULL AND rule_set IN ('lake_id', 'lake_fish_id', 'river_fish_id')
),
uses AS (
    SELECT 'lake_id' AS rule_set, station_id FROM lake_chemistry
    UNION ALL SELECT 'lake_id', station_id FROM plankton_indices
    UNION ALL SELECT 'lake_id', station_id FROM plankton_taxa
    UNION ALL SELECT 'lake_fish_id', station_id FROM lake_fish
    UNION ALL SELECT 'river_fish_id', station_id FROM river_fish
)
SELECT r.rule_no, r.rule_set, r.old_value, r.new_value,
       (SELECT count(*) FROM uses WHERE uses.rule_set = r.rule_set AND station_id = r.old_value) AS n_rows,
       coalesce(bool_or(o.old_value = r.old_value AND o.rule_no < r.rule_no), false) AS shadowed,
       coalesce(bool_or(o.old_value = r.new_value), false) AS chained,
       coalesce(bool_or(o.old_value = r.new_value AND o.new_value = r.old_value), false) AS swapped,
       coalesce(bool_or(o.new_value = r.new_value AND o.old_value <> r.old_value), false) AS merged
FROM rules r LEFT JOIN rules o ON o.rule_set = r.rule_set AND o.rule_no <> r.rule_no
GROUP BY r.rule_no, r.rule_set, r.old_value, r.new_value
