-- The master with each changed customer replaced by their last change.
SELECT *, NULL::TIMESTAMP AS changed_at
FROM customer_tiers ANTI JOIN tier_changes USING (customer_name)
UNION ALL
SELECT customer_name, priority, market_segment, changed_at
FROM tier_changes
QUALIFY change_type <> 'delete' AND row_number() OVER (
    PARTITION BY customer_name ORDER BY changed_at DESC, change_id DESC
) = 1
