SELECT basin, year, count(*) AS n, avg(value) AS value FROM ${flow_values} GROUP BY ALL
