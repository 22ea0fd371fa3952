SELECT sea_area, basin, station, 'mean_flow' AS variable, year, flow AS value
FROM ${monitored_years} WHERE flow IS NOT NULL
