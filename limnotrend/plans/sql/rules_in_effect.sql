SELECT rule_set, old_value, arg_min(new_value, rule_no) AS new_value
FROM corrections WHERE new_value IS NOT NULL GROUP BY ALL
