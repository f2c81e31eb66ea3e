-- Customers on more than one master row.
-- uses: accepted_orders
WITH ordered AS (SELECT customer_name, sum(quantity) AS units FROM accepted_orders GROUP BY ALL)
SELECT
    customer_name,
    count(*) AS master_rows,
    count(DISTINCT coalesce(priority, 99)) AS tier_count,
    min(coalesce(priority, 99)) AS best_priority,
    coalesce(max(units), 0)::BIGINT AS ordered_units,
    ordered_units * (master_rows - 1) AS phantom_units
FROM customer_tiers LEFT JOIN ordered USING (customer_name)
WHERE customer_name IS NOT NULL
GROUP BY customer_name
HAVING count(*) > 1
