WITH blocks AS (
    SELECT struct_pack(station, north, east, month) AS block, variable, year, value
    FROM ${river_monthly_means}
    QUALIFY count(*) OVER (PARTITION BY station, north, east, variable, month) >= 4
)
SELECT variable, block, (b.value - a.value) / (b.year - a.year) AS pair_slope
FROM blocks a JOIN blocks b USING (variable, block) WHERE a.year < b.year
