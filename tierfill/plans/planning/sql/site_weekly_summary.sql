-- The weekly plan of each site.
-- uses: weekly_plans
SELECT
    site, week, supply_a, supply_b, demand, target, commit_qty, demand_cum, commit_cum,
    backlog, is_backlogged, primary_constraint
FROM weekly_plans
WHERE NOT is_overall
