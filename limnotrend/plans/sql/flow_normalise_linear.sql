SELECT sea_area, basin, station, variable, year, flow, value,
       value - CASE WHEN min(flow) OVER series = max(flow) OVER series THEN 0
                    ELSE regr_slope(value, flow) OVER series * (flow - avg(flow) OVER series) END AS normalised
FROM ${load_values}
WHERE sea_area IS NOT NULL AND basin IS NOT NULL AND isfinite(area_km2) AND flow IS NOT NULL
WINDOW series AS (PARTITION BY sea_area, basin, station, variable)
