-- Order ids on more than one row.
WITH different AS (
    SELECT * EXCLUDE (booked_at), count(*) AS copies
    FROM demand_orders WHERE order_id IS NOT NULL GROUP BY ALL
), rivals AS (
    SELECT *, count(*) OVER (PARTITION BY order_id, customer_name, week) AS in_week FROM different
)
SELECT
    order_id,
    sum(copies)::BIGINT AS row_count,
    count(*) AS distinct_orders,
    count(DISTINCT customer_name) AS customer_count,
    bool_or(in_week > 1 AND customer_name IS NOT NULL AND week IS NOT NULL) AS queue_tie
FROM rivals
GROUP BY order_id
HAVING sum(copies) > 1
