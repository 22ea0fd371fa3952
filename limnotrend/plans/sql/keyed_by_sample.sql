-- The relation `merged` with its metadata in structs, in which null equals null.
SELECT struct_pack(sample_id, site_id, station_id, station, north, east, water_body_id,
                   sample_date, sample_year, sample_month, remark, regional) AS sample_key,
       struct_pack(min_depth, max_depth) AS depths,
       * EXCLUDE (sample_id, site_id, station_id, station, north, east, water_body_id,
                  sample_date, sample_year, sample_month, remark, regional, min_depth, max_depth)
FROM merged
