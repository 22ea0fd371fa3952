WITH sheet AS (FROM river_chemistry) FROM ${cleaned_sheet}
