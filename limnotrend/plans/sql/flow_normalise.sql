WITH scaled AS (
    SELECT *, exp(y * (intercept + slope * log10(long_term_flow)) / nullif(intercept + slope * x, 0))
                  * exp(mse / 2) / 1000 AS tonnes
    FROM ${loads_with_fit}
)
SELECT sea_area, basin, station, variable, year, flow, value, CASE WHEN isfinite(tonnes) THEN tonnes END AS normalised
FROM scaled
