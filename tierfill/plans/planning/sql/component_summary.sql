-- Each component's running supply against the running target.
-- uses: weekly_plans
SELECT *, supply_cum - target_cum AS standing, standing < 0 AS is_short
FROM (
    SELECT week, unnest(['A', 'B']) AS component, target_cum, unnest([a_cum, b_cum]) AS supply_cum
    FROM weekly_plans WHERE is_overall
)
