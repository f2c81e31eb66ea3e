-- Each order's moves between weeks across all demand snapshots.
-- uses: extract_orders
WITH appearances AS (
    SELECT
        customer_name, order_id, file_name, recency,
        min(week) AS due,
        lag(due) OVER (PARTITION BY customer_name, order_id ORDER BY recency DESC) AS due_before
    FROM extract_orders
    WHERE customer_name IS NOT NULL AND order_id IS NOT NULL AND week IS NOT NULL
    GROUP BY customer_name, order_id, file_name, recency
)
SELECT
    customer_name,
    order_id,
    count(*) AS snapshot_count,
    arg_max(file_name, recency) AS first_file,
    arg_min(file_name, recency) AS last_file,
    arg_max(due, recency) AS first_week,
    arg_min(due, recency) AS last_week,
    count(*) FILTER (due > due_before) AS slips,
    count(*) FILTER (due < due_before) AS pull_ins
FROM appearances
GROUP BY customer_name, order_id
