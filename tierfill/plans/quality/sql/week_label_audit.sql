-- Rows and units by stated week and by the week of the date.
-- uses: spelled_dates
WITH facts AS (
    SELECT 'demand' AS fact, week, delivery_date, quantity FROM demand_orders
    UNION ALL
    SELECT 'supply', week, delivery_date, quantity FROM supply_deliveries
)
SELECT
    fact,
    week AS stated_week,
    strftime(day, '%G-W%V') AS derived_week,
    CASE
        WHEN derived_week IS NULL THEN 'no_date'
        WHEN stated_week IS NULL THEN 'no_label'
        WHEN stated_week = derived_week THEN 'match'
        ELSE 'mismatch'
    END AS verdict,
    count(*) AS row_count,
    coalesce(sum(quantity), 0)::BIGINT AS units
FROM facts LEFT JOIN spelled_dates USING (delivery_date)
GROUP BY ALL
