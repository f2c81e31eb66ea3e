-- The least-squares line through each site's and component's full calendar of weeks.
-- uses: planning_transactions
WITH supply AS (
    SELECT site, product_type AS component, date_trunc('week', day)::DATE AS monday, units
    FROM planning_transactions WHERE feed = 'supply' AND product_type IN ('A', 'B')
), calendar AS (
    SELECT site, component,
        unnest(generate_series(min(monday), max(monday), INTERVAL 7 DAY))::DATE, 0
    FROM supply GROUP BY site, component
), points AS (
    SELECT
        site, component,
        row_number() OVER (PARTITION BY site, component ORDER BY monday) - 1 AS x,
        sum(units) AS y
    FROM (SELECT * FROM supply UNION ALL SELECT * FROM calendar)
    GROUP BY site, component, monday
)
SELECT
    site,
    component,
    count(*) AS week_count,
    CASE WHEN week_count > 1 THEN regr_slope(y, x) END AS slope,
    CASE WHEN week_count > 1 THEN regr_intercept(y, x) END AS intercept,
    intercept + slope * week_count AS next_week_units
FROM points
GROUP BY site, component
