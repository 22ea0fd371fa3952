SELECT station_id AS water_id, 'Flodmynning' AS category, variable_id, year, value,
       NULL::DOUBLE AS standard_error, NULL::BIGINT AS n, NULL::INTEGER AS regional
FROM (FROM ${load_values} UNION ALL BY NAME FROM ${flow_values})
LEFT JOIN (FROM station_lists WHERE list_name = 'mouth') USING (station)
JOIN codebook ON variable_name = variable
