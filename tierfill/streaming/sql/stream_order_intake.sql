-- The accepted table once all orders have arrived.
-- uses: counted_orders
SELECT * EXCLUDE (delivery_date) FROM counted_orders
