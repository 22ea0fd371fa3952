WITH entries AS (
    SELECT sea_area, basin, station, variable, year, avg(value) AS value, avg(normalised) AS normalised
    FROM ${flow_normalise} GROUP BY ALL
)
SELECT sea_area, variable, year, count(*) AS n_stations, sum(value) AS total_ton,
       count(normalised) AS n_normalised, sum(normalised) AS normalised_ton
FROM entries GROUP BY ALL
