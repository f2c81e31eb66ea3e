-- Each changed order as its last change left it.
SELECT
    customer_name,
    order_id,
    change_type <> 'cancel' AS is_open,
    CASE WHEN is_open THEN week END AS week,
    CASE WHEN is_open THEN quantity END AS quantity,
    changed_at AS last_changed_at,
    count(DISTINCT change_id) OVER (PARTITION BY customer_name, order_id) AS change_count
FROM order_changes
QUALIFY row_number() OVER (
    PARTITION BY customer_name, order_id ORDER BY changed_at DESC, change_id DESC
) = 1
