WITH logs AS (SELECT *, CASE WHEN value > 0 THEN ln(value) END AS level FROM ${lake_fish_annual}),
jumps AS (
    SELECT *, abs(level - lag(level) OVER (PARTITION BY station, north, east, variable ORDER BY year)) AS jump FROM logs
)
SELECT station, north, east, variable, count(*) AS n, CASE WHEN min(value) > 0 THEN max(jump) END AS largest_jump,
       CASE WHEN min(value) > 0 THEN 'ok' ELSE 'failed' END AS status
FROM jumps GROUP BY ALL
