-- The commit board once all orders and deliveries have arrived.
-- uses: accepted_orders, accepted_deliveries
WITH facts AS (
    SELECT week, 0 AS one, 0 AS two, if(product_type = 'Advanced_Chip', quantity, 0) AS chips
    FROM accepted_orders
    UNION ALL
    SELECT
        week,
        if(product_type = 'Subcomponent_1', quantity, 0),
        if(product_type = 'Subcomponent_2', quantity, 0),
        0
    FROM accepted_deliveries
), running AS (
    SELECT
        week,
        sum(sum(one)) OVER (ORDER BY week)::BIGINT AS supply_1_cum,
        sum(sum(two)) OVER (ORDER BY week)::BIGINT AS supply_2_cum,
        sum(sum(chips)) OVER (ORDER BY week)::BIGINT AS demand_cum
    FROM facts GROUP BY week
)
SELECT
    *,
    coalesce(lead(demand_cum) OVER (ORDER BY week), demand_cum) AS target_cum,
    least(supply_1_cum, supply_2_cum, target_cum) AS commit_cum,
    commit_cum - demand_cum AS backlog,
    CASE
        WHEN commit_cum = target_cum THEN '-'
        WHEN supply_1_cum <= supply_2_cum THEN 'Supply A'
        ELSE 'Supply B'
    END AS primary_constraint
FROM running
