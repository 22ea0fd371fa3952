-- The distinct years of each series in the relation `dated`, with the number and length of their period.
WITH years AS (SELECT DISTINCT station, north, east, variable, year FROM dated),
steps AS (
    SELECT *, year::BIGINT - lag(year) OVER (PARTITION BY station, north, east, variable ORDER BY year) AS step
    FROM years
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE step IS NULL OR step >= 4)
                  OVER (PARTITION BY station, north, east, variable ORDER BY year) AS period
    FROM steps
)
SELECT * EXCLUDE step, count(*) OVER (PARTITION BY station, north, east, variable, period) AS period_years
FROM numbered
