-- Counted orders with their place in their customer's queue.
-- uses: counted_orders
SELECT
    *,
    count(*) OVER queue AS queue_no,
    (sum(quantity) OVER queue - quantity)::BIGINT AS units_ahead
FROM counted_orders
WINDOW queue AS (
    PARTITION BY priority, customer_name
    ORDER BY week, order_id, delivery_date, quantity, market_segment ROWS UNBOUNDED PRECEDING
)
