SELECT variable, sign(slope)::INTEGER AS direction,
       row_number() OVER (PARTITION BY variable, sign(slope)
                          ORDER BY abs(slope) DESC, p_value, station, north, east, regional)::INTEGER AS place,
       station, north, east, regional, p_value, slope
FROM ${lake_chemistry_tests}
WHERE p_value < 0.05 AND slope <> 0
QUALIFY place <= 10
