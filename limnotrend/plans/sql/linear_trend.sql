WITH lines AS (
    SELECT *, regr_slope(value, year) OVER series AS change,
           avg(value) OVER series + regr_slope(value, year) OVER series * (year - avg(year) OVER series) AS line
    FROM ${lake_chemistry_annual}
    WINDOW series AS (PARTITION BY station, north, east, variable)
)
SELECT station, north, east, variable, year, regional, value,
       CASE WHEN abs(change) < 1e-10 THEN 0 ELSE change END AS slope,
       CASE WHEN abs(line) < 1e-10 THEN 0 ELSE line END AS trend
FROM lines
