-- Each tier's grant against what its orders received.
-- uses: allocation_report, customer_pools, tier_fill_rates
WITH received AS (
    SELECT priority, sum(allocated_qty)::BIGINT AS handed_out FROM allocation_report GROUP BY ALL
)
SELECT
    priority,
    allocated AS granted,
    handed_out,
    allocated - handed_out AS stranded,
    count(*) AS customer_count,
    count(*) FILTER (c.demand > 0 AND pool = 0) AS empty_pools,
    count(*) FILTER (pool <> c.demand::HUGEINT * allocated // nullif(t.demand, 0)) AS inexact_pools
FROM customer_pools c JOIN tier_fill_rates t USING (priority) JOIN received USING (priority)
GROUP BY priority, allocated, handed_out
