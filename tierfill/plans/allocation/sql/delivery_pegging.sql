-- The units that each delivery and each allocated order share, both queued oldest first.
-- uses: allocation_report, accepted_deliveries
WITH fills AS (
    SELECT
        *,
        count(*) OVER line AS order_no,
        sum(allocated_qty) OVER line::BIGINT AS through,
        through - allocated_qty AS ahead
    FROM allocation_report
    WHERE allocated_qty > 0
    WINDOW line AS (
        ORDER BY week, priority, customer_name, order_id, allocated_qty ROWS UNBOUNDED PRECEDING
    )
), lots AS (
    SELECT
        *,
        count(*) OVER line AS delivery_no,
        sum(quantity) OVER line::BIGINT AS through,
        through - quantity AS ahead
    FROM accepted_deliveries
    WHERE quantity > 0 AND product_type IN ('Subcomponent_1', 'Subcomponent_2')
    WINDOW line AS (
        PARTITION BY product_type ORDER BY week, booked_at, quantity ROWS UNBOUNDED PRECEDING
    )
)
SELECT
    product_type AS component, delivery_no, order_no,
    l.week AS delivery_week, booked_at,
    f.week AS order_week, order_id, customer_name,
    least(l.through, f.through) - greatest(l.ahead, f.ahead) AS pegged_qty
FROM lots l JOIN fills f ON l.ahead < f.through AND f.ahead < l.through
