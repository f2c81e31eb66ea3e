-- The order report for three other pairs of order book and master: 'retiered' has the merged
-- master, 'refreshed' the merged book too, and 'deduplicated' each exported order only once.
-- uses: order_book_upsert, tier_master_upsert, accepted_deliveries
WITH books AS (
    SELECT 'retiered' AS variant, * EXCLUDE (booked_at) FROM demand_orders
    UNION ALL SELECT 'refreshed', * EXCLUDE (updated_at) FROM order_book_upsert
    UNION ALL SELECT DISTINCT 'deduplicated', * EXCLUDE (booked_at) FROM demand_orders
), masters AS (
    SELECT unnest(['retiered', 'refreshed']) AS variant, * FROM tier_master_upsert
    UNION ALL SELECT 'deduplicated', *, NULL FROM customer_tiers
), counted AS (
    SELECT
        books.*,
        coalesce(m.priority, 99) AS priority,
        coalesce(m.market_segment, 'Unknown') AS market_segment,
        least(min(week) OVER (PARTITION BY variant), (SELECT min(week) FROM accepted_deliveries))
            AS first_week
    FROM books LEFT JOIN masters m USING (variant, customer_name)
    WHERE week IS NOT NULL AND customer_name IS NOT NULL AND quantity >= 0
), buildable AS (
    SELECT coalesce(least(
        sum(if(product_type = 'Subcomponent_1', quantity, 0)),
        sum(if(product_type = 'Subcomponent_2', quantity, 0))
    ), 0) AS units
    FROM accepted_deliveries
), measured AS (
    SELECT
        *,
        sum(if(product_type = 'Advanced_Chip', quantity * if(week = first_week, 1, 2), 0))
            OVER (PARTITION BY variant) AS target,
        (SELECT units FROM buildable) AS units,
        sum(quantity) OVER (PARTITION BY variant, priority) AS tier_demand,
        sum(quantity) OVER (PARTITION BY variant ORDER BY priority) - tier_demand AS tiers_ahead,
        sum(quantity) OVER (PARTITION BY variant, priority, customer_name) AS own_demand,
        sum(quantity) OVER (
            PARTITION BY variant, priority, customer_name
            ORDER BY week, order_id, delivery_date, quantity, market_segment
            ROWS UNBOUNDED PRECEDING
        ) - quantity AS units_ahead
    FROM counted
)
SELECT
    *,
    least(tier_demand, greatest(least(units, target) - tiers_ahead, 0))::DOUBLE AS taken,
    floor(own_demand * if(tier_demand > 0, taken / tier_demand, 1))::BIGINT AS pool,
    least(quantity, greatest(pool - units_ahead, 0))::BIGINT AS allocated_qty,
    CASE allocated_qty WHEN quantity THEN 'Full' WHEN 0 THEN 'Unfulfilled' ELSE 'Partial' END
        AS status
FROM measured
