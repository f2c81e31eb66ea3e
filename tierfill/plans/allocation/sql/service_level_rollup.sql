-- Statuses and fill rates by tier, segment and week, with subtotals.
-- uses: allocation_report
SELECT
    CASE grouping(priority, market_segment, week)
        WHEN 0 THEN 'week' WHEN 1 THEN 'segment' WHEN 3 THEN 'tier' ELSE 'total'
    END AS grain,
    priority, market_segment, week,
    count(*) AS order_count,
    count(*) FILTER (status = 'Full') AS full_count,
    count(*) FILTER (status = 'Partial') AS partial_count,
    count(*) FILTER (status = 'Unfulfilled') AS unfulfilled_count,
    count(DISTINCT customer_name) AS customer_count,
    sum(quantity)::BIGINT AS ordered,
    sum(allocated_qty)::BIGINT AS allocated,
    if(ordered > 0, allocated::DOUBLE / ordered, 1) AS fill_rate
FROM allocation_report
GROUP BY ROLLUP (priority, market_segment, week)
HAVING count(*) > 0
