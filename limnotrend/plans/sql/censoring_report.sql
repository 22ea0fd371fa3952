SELECT measure, sample_year AS year, regional, count(*) AS n_cells,
       count(*) FILTER (WHERE state = 'measured') AS n_measured,
       count(*) FILTER (WHERE state = 'below_limit') AS n_below_limit,
       count(*) FILTER (WHERE state = 'doubtful') AS n_doubtful,
       count(*) FILTER (WHERE state = 'unreadable') AS n_unreadable,
       count(DISTINCT number) FILTER (WHERE state = 'below_limit') AS n_limits,
       min(number) FILTER (WHERE state = 'below_limit') AS lowest_limit,
       max(number) FILTER (WHERE state = 'below_limit') AS highest_limit
FROM ${lake_cells} GROUP BY ALL
