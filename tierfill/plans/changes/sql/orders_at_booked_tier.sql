-- Each order with the priority of the period it was booked in, and of the last period.
-- uses: accepted_orders, tier_history
SELECT
    week, order_id, o.customer_name, quantity, booked_at,
    coalesce(booked.priority, 99) AS booked_priority,
    coalesce(latest.priority, 99) AS current_priority,
    current_priority > booked_priority AS demoted
FROM accepted_orders o
LEFT JOIN tier_history booked ON booked.customer_name = o.customer_name
    AND coalesce(booked.valid_from <= booked_at, true)
    AND coalesce(booked_at < booked.valid_to, true)
LEFT JOIN (SELECT * FROM tier_history WHERE valid_to IS NULL) latest
    ON latest.customer_name = o.customer_name
