-- The cells of both wide sheets.
-- uses: weekly_plans
SELECT
    'Summary' AS sheet,
    unnest(range(1, 10))::INTEGER AS metric_no,
    unnest([
        'A_Supply(Act)', 'B_Supply(Act)', 'C_Demand(Act)', 'C_Demand(Prior: Special Logic)',
        'C_Commit(Based on demand prior)', 'Total Demand (Cumulative)', 'Total Commit (Cumulative)',
        'Cumulative Backlog (Commit - Act Demand)', 'Primary Constraint'
    ]) AS metric,
    week,
    unnest(
        [supply_a, supply_b, demand, target, commit_qty, demand_cum, commit_cum, backlog]::VARCHAR[]
        || [primary_constraint]
    ) AS cell
FROM weekly_plans WHERE is_overall
UNION ALL
SELECT
    'Component Commit Summary',
    unnest([1, 2, 3]),
    unnest(['Target (Cum Demand Prior)', 'Supply A (Cumulative)', 'Supply A Standing (Net)']),
    week,
    unnest([target_cum, a_cum, a_cum - target_cum])::VARCHAR
FROM weekly_plans WHERE is_overall
