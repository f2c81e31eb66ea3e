-- The order report with every site as a plan of its own: 'exported' from the order book and master
-- as they are, and 'refreshed' after both change feeds.
-- uses: order_book_upsert, tier_master_upsert, accepted_deliveries
WITH books AS (
    SELECT 'exported' AS variant, * EXCLUDE (booked_at) FROM demand_orders
    UNION ALL SELECT 'refreshed', * EXCLUDE (updated_at) FROM order_book_upsert
), masters AS (
    SELECT 'refreshed' AS variant, * FROM tier_master_upsert
    UNION ALL SELECT 'exported', *, NULL FROM customer_tiers
), counted AS (
    SELECT
        books.*,
        coalesce(m.priority, 99) AS priority,
        coalesce(m.market_segment, 'Unknown') AS market_segment,
        min(week) OVER (PARTITION BY variant, site) AS first_order_week
    FROM books LEFT JOIN masters m USING (variant, customer_name)
    WHERE week IS NOT NULL AND customer_name IS NOT NULL AND quantity >= 0
), buildable AS (
    SELECT site, min(week) AS first_delivery_week, least(
        sum(if(product_type = 'Subcomponent_1', quantity, 0)),
        sum(if(product_type = 'Subcomponent_2', quantity, 0))
    ) AS units
    FROM accepted_deliveries GROUP BY site
), measured AS (
    SELECT
        o.*,
        least(first_order_week, first_delivery_week) AS first_week,
        least(
            coalesce(units, 0),
            sum(if(product_type = 'Advanced_Chip', quantity * if(week = first_week, 1, 2), 0))
                OVER (PARTITION BY variant, o.site)
        ) AS capacity,
        sum(quantity) OVER (PARTITION BY variant, o.site, priority) AS tier_demand,
        sum(quantity) OVER (PARTITION BY variant, o.site ORDER BY priority) - tier_demand
            AS tiers_ahead,
        sum(quantity) OVER (PARTITION BY variant, o.site, priority, customer_name) AS own_demand,
        sum(quantity) OVER (
            PARTITION BY variant, o.site, priority, customer_name
            ORDER BY week, order_id, delivery_date, quantity, market_segment
            ROWS UNBOUNDED PRECEDING
        ) - quantity AS units_ahead
    FROM counted o
    LEFT JOIN buildable b ON o.site IS NOT DISTINCT FROM b.site
), pooled AS (
    SELECT
        *,
        least(tier_demand, greatest(capacity - tiers_ahead, 0))::DOUBLE AS taken,
        floor(own_demand * if(tier_demand > 0, taken / tier_demand, 1))::BIGINT AS pool
    FROM measured
)
SELECT
    variant, site, week, order_id, customer_name, market_segment, priority, quantity,
    least(quantity, greatest(pool - units_ahead, 0))::BIGINT AS allocated_qty,
    CASE allocated_qty WHEN quantity THEN 'Full' WHEN 0 THEN 'Unfulfilled' ELSE 'Partial' END
        AS status
FROM pooled
