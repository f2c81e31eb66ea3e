-- The twenty customers of each tier with the greatest shortfall.
-- uses: allocation_report
WITH customers AS (
    SELECT
        priority,
        customer_name,
        sum(quantity)::BIGINT AS ordered,
        sum(quantity - allocated_qty)::BIGINT AS shortfall,
        count(*) FILTER (status <> 'Full') AS open_orders,
        min(week) FILTER (status <> 'Full') AS first_short_week
    FROM allocation_report GROUP BY ALL
)
SELECT
    priority,
    row_number() OVER (PARTITION BY priority ORDER BY shortfall DESC, customer_name)::INTEGER
        AS short_rank,
    * EXCLUDE (priority)
FROM customers
WHERE shortfall > 0
QUALIFY short_rank <= 20
