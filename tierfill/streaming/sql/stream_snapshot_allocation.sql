-- The last allocation from the drop folder, by tier and customer.
-- uses: run_reports, judged_files
SELECT
    priority,
    customer_name,
    count(*) AS order_count,
    sum(quantity)::BIGINT AS demand,
    sum(allocated_qty)::BIGINT AS allocated,
    demand_file,
    supply_file
FROM run_reports
WHERE run_no = 0 AND EXISTS (SELECT * FROM judged_files WHERE kind = 'master' AND usable)
GROUP BY ALL
