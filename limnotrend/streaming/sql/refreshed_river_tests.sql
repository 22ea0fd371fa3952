WITH earlier AS (
    FROM river_chemistry
    QUALIFY year(make_timestamp(epoch_us(delivered_at))) < max(year(make_timestamp(epoch_us(delivered_at)))) OVER ()
),
stored_tests AS (
    WITH river_chemistry AS (FROM earlier)
    SELECT struct_pack(station, north, east, variable) AS stored_series,
           struct_pack(corrected, statistic, p_value, slope, tau, stars) AS stored_result
    FROM ${river_chemistry_tests}
)
SELECT * EXCLUDE (stored_series, stored_result),
       CASE WHEN stored_series IS NULL THEN 'inserted'
            WHEN stored_result IS DISTINCT FROM struct_pack(corrected, statistic, p_value, slope, tau, stars)
            THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM ${river_chemistry_tests} LEFT JOIN stored_tests ON stored_series = struct_pack(station, north, east, variable)
