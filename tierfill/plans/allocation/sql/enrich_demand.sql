-- Every order with each master row of its customer, or the fallback tier.
SELECT
    week, delivery_date, order_id, o.customer_name, product_type, quantity,
    coalesce(m.priority, 99) AS priority,
    coalesce(m.market_segment, 'Unknown') AS market_segment,
    m.customer_name IS NOT NULL AS in_master
FROM demand_orders o LEFT JOIN customer_tiers m ON o.customer_name = m.customer_name
