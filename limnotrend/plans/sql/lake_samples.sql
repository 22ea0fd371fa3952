WITH chemistry AS (WITH sheet AS (FROM lake_chemistry) FROM ${merged_sheet}),
indices AS (WITH sheet AS (FROM plankton_indices) FROM ${merged_sheet}),
taxa AS (WITH sheet AS (FROM plankton_taxa) FROM ${merged_sheet}),
rules AS (FROM ${rules_in_effect}),
keyed_chemistry AS (WITH merged AS (FROM chemistry) FROM ${keyed_by_sample}),
keyed_indices AS (WITH merged AS (FROM indices) FROM ${keyed_by_sample}),
keyed_taxa AS (
    WITH merged AS (SELECT * RENAME (min_depth_m AS min_depth, max_depth_m AS max_depth) FROM taxa)
    SELECT sample_key, depths AS taxa_depths, coalesce(COLUMNS(* EXCLUDE (sample_key, depths)), 0)
    FROM ${keyed_by_sample}
),
paired AS (
    SELECT sample_key.*, * EXCLUDE sample_key
    FROM (FROM keyed_indices FULL JOIN keyed_chemistry USING (sample_key, depths)
                             FULL JOIN keyed_taxa USING (sample_key))
),
summed AS (
    SELECT *, round(1000 * (
        cyanobacteria + bacillariophyta + charophyta + chlorophyta + chrysophyceae + cryptophyta + dinophyceae
        + euglenophyceae + haptophyta + raphidophyceae + synurophyceae + xanthophyceae + other_taxa), 7) AS thousandths
    FROM paired
)
SELECT sample_id, site_id, coalesce(ids.new_value, station_id) AS station_id,
       coalesce(renames.new_value, station) AS station, north, east,
       coalesce(bodies.new_value, water_body_id) AS water_body_id, sample_date, sample_year, sample_month,
       coalesce(depths.min_depth, taxa_depths.min_depth) AS min_depth,
       coalesce(depths.max_depth, taxa_depths.max_depth) AS max_depth, remark, regional,
       no2_no3_n, nh4_n, kjeldahl_n, tot_n_tnb, tot_n_ps, tot_p, po4_p, toc, alk_acid, si, so4, ph, abs_420,
       tot_n, alk, secchi_scope, secchi_no_scope, secchi, oxygen, chlorophyll,
       coalesce(biovolume, round_even(thousandths, 0) / 1000) AS biovolume,
       cyanobacteria, bacillariophyta, charophyta, chlorophyta, chrysophyceae, cryptophyta, dinophyceae,
       euglenophyceae, haptophyta, raphidophyceae, synurophyceae, xanthophyceae, other_taxa
FROM summed
LEFT JOIN rules bodies ON bodies.rule_set = 'water_body' AND bodies.old_value = summed.station_id
LEFT JOIN rules ids ON ids.rule_set = 'lake_id' AND ids.old_value = summed.station_id
LEFT JOIN rules renames ON renames.rule_set = 'lake_name' AND renames.old_value = summed.station
