-- Each customer's orders as they are served.
-- uses: queued_orders
SELECT priority, customer_name, queue_no, week, order_id, delivery_date, quantity, units_ahead
FROM queued_orders
