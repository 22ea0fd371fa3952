-- The relation `sheet` with values in place of measure text, and its regional flag.
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM sheet),
metadata AS (
    SELECT COLUMNS('_id$|^sample_|_depth|^(source_file|delivered_at|station|north|east|remark)$'),
           (starts_with(source_file, 'RMÖ_') OR starts_with(source_file, 'SRK_'))::INTEGER AS regional
    FROM numbered
),
texts AS (
    SELECT row_id,
           COLUMNS(lambda name: NOT regexp_matches(
               name, '_id$|^sample_|_depth|^(source_file|delivered_at|station|north|east|remark)$'))
    FROM numbered
),
numbers AS (
    SELECT row_id,
           try_cast(replace(regexp_extract(COLUMNS(* EXCLUDE row_id), '-?[0-9]+([.,][0-9]+)?'), ',', '.') AS DOUBLE)
               / CASE left(trim(COLUMNS(* EXCLUDE row_id), ' '), 1) WHEN '[' THEN NULL WHEN '<' THEN 2 ELSE 1 END
    FROM texts
)
SELECT * EXCLUDE row_id FROM metadata JOIN numbers USING (row_id)
