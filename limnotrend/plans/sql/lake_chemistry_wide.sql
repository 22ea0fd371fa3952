FROM (SELECT station, north, east, year, regional, variable, value FROM ${lake_chemistry_annual})
PIVOT (max(value) FOR variable IN (
    'inorganic_n', 'tot_n', 'tot_p', 'po4_p', 'toc', 'alkalinity', 'secchi', 'si', 'so4', 'ph', 'abs_420', 'oxygen'))
