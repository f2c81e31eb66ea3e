-- What each site can still promise a tier: its least surplus over this and all later weeks.
-- uses: counted_orders, accepted_deliveries, weekly_balance
WITH grid AS (
    SELECT site, priority, week
    FROM (SELECT site FROM counted_orders UNION SELECT site FROM accepted_deliveries),
         (SELECT DISTINCT priority FROM counted_orders),
         weekly_balance
), curves AS (
    SELECT
        *,
        (
            SELECT least(
                coalesce(sum(quantity) FILTER (product_type = 'Subcomponent_1'), 0),
                coalesce(sum(quantity) FILTER (product_type = 'Subcomponent_2'), 0)
            )
            FROM accepted_deliveries d WHERE d.site IS NOT DISTINCT FROM g.site AND d.week <= g.week
        )::BIGINT AS buildable_cum,
        (
            SELECT coalesce(sum(quantity), 0) FROM counted_orders o
            WHERE o.site IS NOT DISTINCT FROM g.site AND o.week <= g.week AND o.priority <= g.priority
        )::BIGINT AS claimed_cum
    FROM grid g
), tightest AS (
    SELECT *, min({'surplus': buildable_cum - claimed_cum, 'week': week})
        OVER (PARTITION BY site, priority ORDER BY week DESC) AS low
    FROM curves
)
SELECT * EXCLUDE (low), greatest(low.surplus, 0) AS available, low.week AS binding_week
FROM tightest
