-- The rows of the relation `dated` that lie in periods of at least ten years.
WITH kept AS (
    SELECT struct_pack(station, north, east, variable, year) AS series_year,
           count(*) OVER series AS n_years, max(year) OVER series AS last_year
    FROM ${year_periods}
    WHERE period_years >= 10
    WINDOW series AS (PARTITION BY station, north, east, variable)
)
SELECT * EXCLUDE series_year FROM dated JOIN kept ON series_year = struct_pack(station, north, east, variable, year)
