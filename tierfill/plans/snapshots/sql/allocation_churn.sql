-- Each customer's demand and units in the last two runs.
-- uses: run_reports
SELECT
    customer_name,
    sum(if(run_no = 2, quantity, 0))::BIGINT AS old_demand,
    sum(if(run_no = 1, quantity, 0))::BIGINT AS new_demand,
    sum(if(run_no = 2, allocated_qty, 0))::BIGINT AS old_allocated,
    sum(if(run_no = 1, allocated_qty, 0))::BIGINT AS new_allocated,
    new_allocated - old_allocated AS gain
FROM run_reports
WHERE run_no IN (1, 2)
GROUP BY customer_name
