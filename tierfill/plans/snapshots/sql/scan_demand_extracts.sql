-- All demand snapshots, typed.
-- uses: extract_orders, spelled_dates
SELECT file_name, week, day AS delivery_date, order_id, customer_name, product_type, quantity
FROM extract_orders LEFT JOIN spelled_dates USING (delivery_date)
