-- uses: allocation_report, allocation_refresh
WITH lines AS (
    SELECT *, false AS is_new FROM allocation_report
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM allocation_refresh
), totals AS (
    SELECT customer_name, order_id,
        count(*) FILTER (NOT is_new) AS old_lines,
        sum(IF(is_new, 0, quantity))::BIGINT AS old_quantity,
        sum(IF(is_new, 0, allocated_qty))::BIGINT AS old_allocated,
        count(*) FILTER (is_new) AS new_lines,
        sum(IF(is_new, quantity, 0))::BIGINT AS new_quantity,
        sum(IF(is_new, allocated_qty, 0))::BIGINT AS new_allocated
    FROM lines GROUP BY customer_name, order_id
)
SELECT *, CASE
    WHEN old_lines = 0 THEN 'added'
    WHEN new_lines = 0 THEN 'removed'
    WHEN new_quantity <> old_quantity THEN 'resized'
    WHEN new_allocated > old_allocated THEN 'gained'
    WHEN new_allocated < old_allocated THEN 'lost'
END AS change
FROM totals WHERE change IS NOT NULL
