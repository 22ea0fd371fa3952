WITH samples AS (
    SELECT *, NULL::DOUBLE AS tot_n, NULL::DOUBLE AS alk, NULL::DOUBLE AS secchi_scope,
           NULL::DOUBLE AS secchi_no_scope, NULL::DOUBLE AS secchi, NULL::DOUBLE AS oxygen
    FROM ${river_values}
),
dated AS (
    SELECT *, sample_year AS year, sample_month AS month
    FROM ${visit_observations}
    WHERE sample_year IS NOT NULL AND sample_month BETWEEN 1 AND 12
)
FROM ${long_period_rows}
