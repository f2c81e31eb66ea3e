-- Every counted order's units and status.
-- uses: queued_orders, customer_pools
SELECT
    week, order_id, customer_name, market_segment, priority, quantity,
    least(quantity, greatest(pool - units_ahead, 0)) AS allocated_qty,
    CASE allocated_qty WHEN quantity THEN 'Full' WHEN 0 THEN 'Unfulfilled' ELSE 'Partial' END
        AS status
FROM queued_orders JOIN customer_pools USING (priority, customer_name)
