-- uses: counted_orders, accepted_deliveries, bom_explosion
WITH queue AS MATERIALIZED (
    SELECT site,
        row_number() OVER (
            PARTITION BY site ORDER BY priority, week, order_id, customer_name, product_type, quantity
        ) AS queue_no,
        priority, week, order_id, customer_name, product_type, quantity
    FROM counted_orders
), received AS (
    SELECT site, product_type AS component, week,
        sum(sum(quantity)) OVER (PARTITION BY site, product_type ORDER BY week) AS so_far
    FROM accepted_deliveries GROUP BY site, product_type, week
), parts AS (
    SELECT site, queue_no, component, quantity::HUGEINT * units_needed AS units,
        sum(units) OVER (PARTITION BY site, component ORDER BY queue_no) AS through
    FROM queue JOIN bom_explosion ON parent_type = product_type
), reserved AS (
    SELECT p.site, queue_no, p.component,
        least(units, greatest(through - coalesce(max(so_far), 0), 0)) AS missing,
        min(week) FILTER (units > 0 AND so_far >= through) AS ready_week
    FROM parts p LEFT JOIN received r ON r.site IS NOT DISTINCT FROM p.site AND r.component = p.component
    GROUP BY p.site, queue_no, p.component, units, through
), kits AS (
    SELECT site, queue_no, sum(missing)::BIGINT AS missing_units, max(ready_week) AS ready_week,
        coalesce(string_agg(component, ',' ORDER BY component) FILTER (missing > 0), '') AS lacking
    FROM reserved GROUP BY site, queue_no
)
SELECT q.*, missing_units, lacking AS missing_components,
    IF(missing_units = 0, greatest(week, ready_week), NULL) AS kit_week,
    CASE WHEN missing_units IS NULL THEN 'No bill' WHEN missing_units > 0 THEN 'Short'
        WHEN kit_week > week THEN 'Late' ELSE 'Clear' END AS status
FROM queue q LEFT JOIN kits k ON k.site IS NOT DISTINCT FROM q.site AND k.queue_no = q.queue_no
