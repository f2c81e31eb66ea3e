-- The order report from the newest extracts.
-- uses: run_reports
SELECT week, order_id, customer_name, market_segment, priority, quantity, allocated_qty, status
FROM run_reports
WHERE run_no = 0
