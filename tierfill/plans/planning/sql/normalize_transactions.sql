-- Typed transactions, ranked within their feed.
-- uses: planning_transactions
SELECT
    feed, week, day AS delivery_date, product_type, units AS quantity, site,
    rank() OVER (PARTITION BY feed ORDER BY week, product_type) AS sort_rank
FROM planning_transactions
