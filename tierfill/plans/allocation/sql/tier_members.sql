-- The ordering customers of each tier.
-- uses: counted_orders
SELECT
    priority,
    customer_name,
    dense_rank() OVER (ORDER BY priority)::INTEGER AS service_rank,
    count(*) OVER (PARTITION BY priority) AS tier_customers
FROM counted_orders
GROUP BY priority, customer_name
