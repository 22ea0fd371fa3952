WITH sheets AS (
    SELECT 'lake_chemistry' AS table_name, * FROM lake_chemistry
    UNION ALL BY NAME SELECT 'plankton_indices' AS table_name, * FROM plankton_indices
    UNION ALL BY NAME SELECT 'river_chemistry' AS table_name, * FROM river_chemistry
    UNION ALL BY NAME
    SELECT 'plankton_taxa' AS table_name, * RENAME (min_depth_m AS min_depth, max_depth_m AS max_depth)
    FROM plankton_taxa
),
faults AS (
    SELECT table_name, source_file,
           station IS NULL OR coalesce(isnan(north), true) OR coalesce(isnan(east), true) AS no_site,
           sample_date IS NULL AS no_date,
           sample_year IS NULL OR sample_month IS NULL OR sample_month NOT BETWEEN 1 AND 12 AS bad_period,
           NOT no_date AND NOT bad_period
               AND (year(sample_date) <> sample_year OR month(sample_date) <> sample_month) AS date_conflict,
           coalesce(isnan(max_depth), true) AS no_depth,
           coalesce(min_depth > max_depth AND NOT isnan(min_depth), false) AS depth_conflict,
           no_site OR no_date OR bad_period OR date_conflict OR no_depth OR depth_conflict AS n_faulty
    FROM sheets
)
SELECT table_name, source_file, count(*) AS n_rows, sum(COLUMNS(* EXCLUDE (table_name, source_file))::INTEGER)::BIGINT
FROM faults GROUP BY table_name, source_file
