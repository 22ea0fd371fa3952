-- The harmonised surface and bottom values of the relation `samples`, in long form.
WITH layered AS (
    SELECT *,
           max_depth = min(max_depth) OVER visit AND max_depth <= 2 AS at_surface,
           max_depth = max(max_depth) OVER visit AS at_bottom
    FROM samples
    WINDOW visit AS (PARTITION BY station, north, east, sample_date)
    QUALIFY NOT bool_or(max_depth IS NULL OR isnan(max_depth)) OVER visit
),
harmonised AS (
    SELECT sample_id, site_id, station_id, station, north, east, sample_date, sample_year, sample_month, regional,
           max_depth, water_body_id, at_surface, at_bottom,
           no2_no3_n + nh4_n AS inorganic_n,
           coalesce(CASE WHEN 12 * sample_year::BIGINT + sample_month > 24117 THEN tot_n_tnb END,
                    kjeldahl_n + no2_no3_n, tot_n_ps, tot_n) AS tot_n,
           coalesce(alk_acid, alk) AS alkalinity,
           coalesce(secchi_scope, secchi_no_scope, secchi) AS secchi,
           1000 * si AS si, tot_p, po4_p, toc, so4, ph, abs_420, oxygen
    FROM layered
)
SELECT * EXCLUDE (at_surface, at_bottom)
FROM harmonised UNPIVOT (value FOR variable IN (
    inorganic_n, tot_n, alkalinity, secchi, si, tot_p, po4_p, toc, so4, ph, abs_420, oxygen))
WHERE CASE variable WHEN 'oxygen' THEN at_bottom ELSE at_surface END
