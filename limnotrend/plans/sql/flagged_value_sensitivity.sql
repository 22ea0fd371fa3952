WITH unbracketed AS (
    SELECT * EXCLUDE (no2_no3_n, nh4_n, kjeldahl_n, tot_n_tnb, tot_n_ps,
                      tot_p, po4_p, toc, alk_acid, si, so4, ph, abs_420),
           regexp_replace(
               COLUMNS('^(no2_no3_n|nh4_n|kjeldahl_n|tot_n_tnb|tot_n_ps|tot_p|po4_p|toc|alk_acid|si|so4|ph|abs_420)$'),
               '^ *\[[\[\] ]*(-?[0-9]+([.,][0-9]+)?)[\[\] ]*$', '\1')
    FROM river_chemistry
),
dropped AS (WITH tests AS (FROM ${river_chemistry_tests}) FROM ${with_direction}),
retained AS (
    WITH river_chemistry AS (FROM unbracketed), tests AS (FROM ${river_chemistry_tests}) FROM ${with_direction}
),
compared AS (
    SELECT series, a.p_value, a.slope, a.direction, b.p_value AS p_value_kept, b.slope AS slope_kept,
           b.direction AS direction_kept, a.direction IS DISTINCT FROM b.direction AS differs
    FROM (SELECT struct_pack(station, north, east, variable) AS series, * FROM dropped) a
    FULL JOIN (SELECT struct_pack(station, north, east, variable) AS series, * FROM retained) b USING (series)
)
SELECT series.*, * EXCLUDE series FROM compared
