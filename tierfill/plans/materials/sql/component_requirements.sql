-- Each bought component's weekly needs against its deliveries.
-- uses: accepted_orders, accepted_deliveries, bom_explosion
WITH grid AS (
    SELECT unnest((SELECT list(DISTINCT component) FROM bom_explosion)) AS component, week
    FROM (SELECT week FROM accepted_orders UNION SELECT week FROM accepted_deliveries)
), needs AS (
    SELECT component, week, sum(quantity * units_needed) AS needed
    FROM accepted_orders JOIN bom_explosion ON parent_type = product_type GROUP BY ALL
), arrivals AS (
    SELECT product_type AS component, week, sum(quantity) AS arrived
    FROM accepted_deliveries GROUP BY ALL
)
SELECT
    component,
    week,
    coalesce(needed, 0)::BIGINT AS required,
    coalesce(arrived, 0)::BIGINT AS delivered,
    sum(delivered - required) OVER (PARTITION BY component ORDER BY week)::BIGINT AS standing,
    standing < 0 AS is_short
FROM grid LEFT JOIN needs USING (component, week) LEFT JOIN arrivals USING (component, week)
