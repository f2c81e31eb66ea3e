-- Accepted orders, once per master row of their customer.
-- uses: accepted_orders
SELECT
    o.*,
    coalesce(m.priority, 99) AS priority,
    coalesce(m.market_segment, 'Unknown') AS market_segment
FROM accepted_orders o LEFT JOIN customer_tiers m USING (customer_name)
