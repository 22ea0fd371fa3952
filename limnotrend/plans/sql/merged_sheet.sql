-- The cleaned relation `sheet`, each row as often as the file that holds it most often.
WITH packed AS (
    SELECT source_file, struct_pack(*COLUMNS(* EXCLUDE (source_file, delivered_at))) AS content FROM ${cleaned_sheet}
),
replicates AS (SELECT DISTINCT content, row_number() OVER (PARTITION BY content, source_file) FROM packed)
SELECT content.* FROM replicates
