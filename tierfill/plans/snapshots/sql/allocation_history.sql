-- Each run's totals by tier.
-- uses: run_reports
SELECT
    demand_file, priority, supply_file,
    count(*) AS order_count,
    count(*) FILTER (status = 'Full') AS full_count,
    sum(quantity)::BIGINT AS demand,
    sum(allocated_qty)::BIGINT AS allocated
FROM run_reports
WHERE run_no > 0
GROUP BY ALL
