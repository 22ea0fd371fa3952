SELECT sea_area, basin, station, variable, year, flow, value, area_km2
FROM ${monitored_years} UNPIVOT (value FOR variable IN (tot_n_ton, po4_p_ton, tot_p_ton, toc_ton, inorganic_n_ton))
WHERE isfinite(value)
