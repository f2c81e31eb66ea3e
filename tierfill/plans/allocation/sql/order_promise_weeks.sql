-- One queue of all orders, and the first week from its own on whose commit covers each.
-- uses: counted_orders, commit_overlap
WITH queue AS MATERIALIZED (
    SELECT
        count(*) OVER line AS queue_no,
        week, priority, order_id, customer_name, quantity,
        sum(quantity) OVER line::BIGINT AS units_through
    FROM counted_orders
    WINDOW line AS (
        ORDER BY week, priority, order_id, customer_name, quantity ROWS UNBOUNDED PRECEDING
    )
)
SELECT
    q.*,
    min(c.week) FILTER (commit_cum >= units_through) AS promise_week,
    CASE WHEN max(commit_cum) >= max(units_through)
        THEN count(*) FILTER (commit_cum < units_through)::INTEGER
    END AS weeks_late
FROM queue q JOIN commit_overlap c ON c.week >= q.week
GROUP BY ALL
