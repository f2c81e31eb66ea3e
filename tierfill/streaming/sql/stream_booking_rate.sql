-- Each tier's intake in the 28 days from every Monday.
-- uses: counted_orders
SELECT
    date_trunc('week', booked_at)::DATE - days_back AS window_start,
    priority,
    count(*) AS order_count,
    sum(quantity)::BIGINT AS units,
    max(quantity) AS largest_order
FROM (SELECT *, unnest([0, 7, 14, 21]) AS days_back FROM counted_orders)
GROUP BY ALL
