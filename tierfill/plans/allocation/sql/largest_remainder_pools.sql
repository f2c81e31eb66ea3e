-- Exact pro-rata pools, topped up by largest remainder.
-- uses: customer_pools, tier_fill_rates
WITH shares AS (
    SELECT
        priority, customer_name, c.demand, allocated,
        (c.demand::HUGEINT * allocated // greatest(t.demand, 1))::BIGINT AS base_pool,
        c.demand::HUGEINT * allocated % greatest(t.demand, 1) AS remainder
    FROM customer_pools c JOIN tier_fill_rates t USING (priority)
)
SELECT
    priority, customer_name, demand, base_pool,
    base_pool + (
        row_number() OVER (PARTITION BY priority ORDER BY remainder DESC, customer_name)
        <= allocated - sum(base_pool) OVER (PARTITION BY priority)
    )::BIGINT AS pool
FROM shares
