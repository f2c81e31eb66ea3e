-- Orders and deliveries that break a rule, with every reason.
WITH facts AS (
    SELECT 'demand' AS fact, * FROM demand_orders
    UNION ALL BY NAME
    SELECT 'supply' AS fact, * FROM supply_deliveries
)
SELECT
    fact,
    concat_ws(
        ',',
        CASE WHEN week IS NULL THEN 'null_week' END,
        CASE WHEN fact = 'demand' AND customer_name IS NULL THEN 'null_customer' END,
        CASE WHEN quantity IS NULL THEN 'null_quantity' END,
        CASE WHEN quantity < 0 THEN 'negative_quantity' END
    ) AS reasons,
    week, delivery_date, order_id, customer_name, product_type, quantity, site, booked_at
FROM facts
WHERE reasons <> ''
