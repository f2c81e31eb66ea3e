-- Orders that differ between the two newest demand snapshots.
-- uses: extract_orders
WITH orders AS (
    SELECT recency, customer_name, order_id, min(week) AS week, sum(quantity)::BIGINT AS quantity
    FROM extract_orders WHERE customer_name IS NOT NULL AND order_id IS NOT NULL GROUP BY ALL
)
SELECT
    customer_name,
    order_id,
    CASE
        WHEN o.recency IS NULL THEN 'added'
        WHEN n.recency IS NULL THEN 'removed'
        ELSE 'changed'
    END AS change_kind,
    o.week AS old_week, n.week AS new_week, o.quantity AS old_quantity, n.quantity AS new_quantity
FROM (SELECT * FROM orders WHERE recency = 2) o
FULL JOIN (SELECT * FROM orders WHERE recency = 1) n USING (customer_name, order_id)
WHERE change_kind <> 'changed' OR o.week IS DISTINCT FROM n.week
    OR o.quantity IS DISTINCT FROM n.quantity
