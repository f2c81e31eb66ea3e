-- Each customer's priority and units before and after the tier changes.
-- uses: allocation_report, report_variants
WITH before AS (
    SELECT customer_name, min(priority) AS old_priority, sum(allocated_qty)::BIGINT AS old_allocated
    FROM allocation_report GROUP BY customer_name
), after AS (
    SELECT customer_name, min(priority) AS new_priority, sum(allocated_qty)::BIGINT AS new_allocated
    FROM report_variants WHERE variant = 'retiered' GROUP BY customer_name
)
SELECT
    customer_name, old_priority, new_priority, old_allocated, new_allocated,
    new_allocated - old_allocated AS gain
FROM before JOIN after USING (customer_name)
