-- The order report after both change feeds.
-- uses: report_variants
SELECT week, order_id, customer_name, market_segment, priority, quantity, allocated_qty, status
FROM report_variants
WHERE variant = 'refreshed'
