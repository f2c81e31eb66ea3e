-- The weekly plan of all sites together.
-- uses: weekly_plans
SELECT
    week, supply_a, supply_b, demand, target, commit_qty, demand_cum, commit_cum,
    backlog, is_backlogged, primary_constraint
FROM weekly_plans
WHERE is_overall
