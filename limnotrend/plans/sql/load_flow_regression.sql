SELECT DISTINCT ON (sea_area, basin, station, variable)
       sea_area, basin, station, variable, n, long_term_flow, intercept, slope, mse
FROM ${loads_with_fit}
