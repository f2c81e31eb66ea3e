-- Pools under the highest equal cap that each tier's grant affords, found by bisection.
-- uses: customer_pools, tier_fill_rates
WITH RECURSIVE bounds (priority, allocated, low, high) AS (
    SELECT priority, allocated, 0::BIGINT, max(c.demand)
    FROM customer_pools c JOIN tier_fill_rates USING (priority) GROUP BY priority, allocated
    UNION ALL
    SELECT priority, allocated, if(fits, middle, low), if(fits, high, middle - 1)
    FROM (
        SELECT
            priority, allocated, low, high,
            (low + high + 1) // 2 AS middle,
            sum(least(demand, (low + high + 1) // 2)) <= allocated AS fits
        FROM bounds JOIN customer_pools USING (priority)
        WHERE low < high
        GROUP BY priority, allocated, low, high
    )
)
SELECT
    priority, customer_name, demand,
    low AS fair_cap,
    least(demand, low) AS fair_pool,
    pool AS pro_rata_pool
FROM customer_pools JOIN bounds USING (priority)
WHERE low = high
