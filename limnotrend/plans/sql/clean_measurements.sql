SELECT sample_id, source_file, regional, measure, state, value, value_with_doubtful FROM ${lake_cells}
