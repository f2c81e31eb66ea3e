-- The order book with each changed order replaced by its last change.
SELECT * EXCLUDE (booked_at), booked_at AS updated_at
FROM demand_orders ANTI JOIN order_changes USING (customer_name, order_id)
UNION ALL
SELECT week, delivery_date, order_id, customer_name, product_type, quantity, site, changed_at
FROM order_changes
QUALIFY change_type <> 'cancel' AND row_number() OVER (
    PARTITION BY customer_name, order_id ORDER BY changed_at DESC, change_id DESC
) = 1
