SELECT * EXCLUDE (site_id, station_id, north, east, water_body_id,
                  sample_year, sample_month, min_depth, remark, regional)
FROM ${lake_values}
QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY
    delivered_at DESC, source_file DESC, station DESC, sample_date DESC, max_depth DESC, no2_no3_n DESC, nh4_n DESC,
    kjeldahl_n DESC, tot_n_tnb DESC, tot_n_ps DESC, tot_p DESC, po4_p DESC, toc DESC, alk_acid DESC, si DESC, so4 DESC,
    ph DESC, abs_420 DESC, tot_n DESC, alk DESC, secchi_scope DESC, secchi_no_scope DESC, secchi DESC, oxygen DESC,
    chlorophyll DESC) = 1
