WITH dated AS (
    SELECT *, sample_year + (sample_month = 12)::INTEGER AS year, sample_month % 12 // 3 AS season
    FROM ${lake_observations}
    WHERE sample_year IS NOT NULL AND sample_month BETWEEN 1 AND 12
)
FROM ${long_period_rows}
