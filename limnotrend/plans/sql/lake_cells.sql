WITH cells AS (
    SELECT *, (starts_with(source_file, 'RMÖ_') OR starts_with(source_file, 'SRK_'))::INTEGER AS regional
    FROM lake_chemistry UNPIVOT (cell FOR measure IN (
        no2_no3_n, nh4_n, kjeldahl_n, tot_n_tnb, tot_n_ps, tot_p, po4_p, toc, alk_acid, si, so4, ph, abs_420,
        tot_n, alk, secchi_scope, secchi_no_scope, secchi, oxygen, chlorophyll))
)
FROM ${cleaned_cells}
