-- The orders that may take part in an allocation.
SELECT * FROM demand_orders
WHERE week IS NOT NULL AND customer_name IS NOT NULL AND quantity >= 0
