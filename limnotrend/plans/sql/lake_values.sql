WITH sheet AS (FROM lake_chemistry) FROM ${cleaned_sheet}
