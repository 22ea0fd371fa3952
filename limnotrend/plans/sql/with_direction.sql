-- The relation `tests` with the published direction.
SELECT *, CASE WHEN p_value < 0.05 AND slope > 0 THEN 1 WHEN p_value < 0.05 AND slope < 0 THEN -1
               WHEN p_value > 0.05 THEN 0 END AS direction
FROM tests
