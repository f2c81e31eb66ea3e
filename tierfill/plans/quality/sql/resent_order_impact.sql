-- Each customer's demand and units with and without the re-sent copies of orders.
-- uses: allocation_report, report_variants
WITH before AS (
    SELECT customer_name, sum(quantity)::BIGINT AS demand, sum(allocated_qty)::BIGINT AS units
    FROM allocation_report GROUP BY customer_name
), after AS (
    SELECT customer_name, sum(quantity)::BIGINT AS demand, sum(allocated_qty)::BIGINT AS units
    FROM report_variants WHERE variant = 'deduplicated' GROUP BY customer_name
)
SELECT
    customer_name,
    before.demand AS old_demand, after.demand AS new_demand,
    before.units AS old_allocated, after.units AS new_allocated,
    after.units - before.units AS gain
FROM before JOIN after USING (customer_name)
