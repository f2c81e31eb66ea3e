-- The accepted deliveries of each run.
-- uses: snapshot_runs, extract_deliveries
SELECT run_no, week, product_type, quantity
FROM extract_deliveries JOIN snapshot_runs ON file_name = supply_file
WHERE week IS NOT NULL AND quantity >= 0
