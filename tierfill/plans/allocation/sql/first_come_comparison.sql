-- Each customer's units in one common queue and under tiering.
-- uses: counted_orders, commit_overlap, allocation_report
WITH queue AS (
    SELECT
        *,
        (SELECT max(commit_cum) FROM commit_overlap) + quantity - sum(quantity) OVER (
            ORDER BY week, order_id, customer_name, priority ROWS UNBOUNDED PRECEDING
        ) AS capacity_left
    FROM counted_orders
), tiered AS (
    SELECT priority, customer_name, sum(allocated_qty)::BIGINT AS tiered_qty
    FROM allocation_report GROUP BY ALL
)
SELECT
    priority,
    customer_name,
    sum(quantity)::BIGINT AS demand,
    sum(least(quantity, greatest(capacity_left, 0)))::BIGINT AS first_come_qty,
    tiered_qty,
    tiered_qty - first_come_qty AS gain
FROM queue JOIN tiered USING (priority, customer_name)
GROUP BY priority, customer_name, tiered_qty
