-- The last week of each tier's waterfall.
-- uses: tier_waterfall
SELECT
    priority,
    demand_cum AS demand,
    allocated_cum AS allocated,
    CASE WHEN demand_cum > 0 THEN allocated_cum::DOUBLE / demand_cum ELSE 1 END AS fill_rate
FROM tier_waterfall
QUALIFY week = max(week) OVER ()
