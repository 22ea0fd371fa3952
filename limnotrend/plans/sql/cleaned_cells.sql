-- The relation `cells` with the number, state and values of its text column `cell`.
SELECT *,
       try_cast(replace(regexp_extract(cell, '-?[0-9]+([.,][0-9]+)?'), ',', '.') AS DOUBLE) AS number,
       CASE WHEN starts_with(trim(cell, ' '), '[') THEN 'doubtful'
            WHEN number IS NULL THEN 'unreadable'
            WHEN starts_with(trim(cell, ' '), '<') THEN 'below_limit'
            ELSE 'measured' END AS state,
       CASE state WHEN 'measured' THEN number WHEN 'below_limit' THEN number / 2 END AS value,
       CASE WHEN state = 'doubtful' AND regexp_full_match(trim(cell, '[] '), '-?[0-9]+([.,][0-9]+)?')
            THEN number ELSE value END AS value_with_doubtful
FROM cells
