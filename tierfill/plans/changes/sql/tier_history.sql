-- The unbroken periods of each customer's priority.
WITH names AS (
    SELECT customer_name, coalesce(priority, 99) AS listed FROM customer_tiers
    UNION ALL
    SELECT customer_name, NULL FROM tier_changes
), settings AS (
    SELECT customer_name, NULL::TIMESTAMP AS valid_from, coalesce(min(listed), 99) AS priority
    FROM names WHERE customer_name IS NOT NULL GROUP BY customer_name
    UNION ALL
    SELECT customer_name, changed_at, if(change_type = 'delete', 99, coalesce(priority, 99))
    FROM tier_changes
    QUALIFY row_number() OVER (PARTITION BY customer_name, changed_at ORDER BY change_id DESC) = 1
), turns AS (
    SELECT * FROM settings
    QUALIFY priority IS DISTINCT FROM
        lag(priority) OVER (PARTITION BY customer_name ORDER BY valid_from NULLS FIRST)
)
SELECT
    customer_name,
    row_number() OVER timeline::INTEGER AS period_no,
    priority,
    valid_from,
    lead(valid_from) OVER timeline AS valid_to
FROM turns
WINDOW timeline AS (PARTITION BY customer_name ORDER BY valid_from NULLS FIRST)
