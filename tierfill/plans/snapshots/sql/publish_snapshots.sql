-- The rows of the three published extracts.
-- uses: spelled_dates
WITH facts AS (
    SELECT 'demand' AS kind, * FROM demand_orders
    UNION ALL BY NAME
    SELECT 'supply' AS kind, * FROM supply_deliveries
)
SELECT
    kind || '_data_' || strftime(max(booked_at) OVER (), '%Y%m%d_%H%M%S') || '.csv' AS file_name,
    coalesce(strftime(day, '%G-W%V'), nullif(week, '')) AS week,
    day AS delivery_date,
    nullif(order_id, '') AS order_id,
    nullif(customer_name, '') AS customer_name,
    nullif(product_type, '') AS product_type,
    quantity
FROM facts LEFT JOIN spelled_dates USING (delivery_date)
UNION ALL BY NAME
SELECT
    'master_customer_tiers.csv' AS file_name,
    nullif(customer_name, '') AS customer_name,
    priority,
    nullif(market_segment, '') AS market_segment
FROM customer_tiers
