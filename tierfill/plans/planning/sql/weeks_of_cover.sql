-- The week in which each week's running supply is overtaken by demand.
-- uses: weekly_plans
WITH stock AS (
    SELECT *, unnest(['A', 'B']) AS component, unnest([a_cum, b_cum]) AS supply_cum
    FROM weekly_plans WHERE NOT is_overall
)
SELECT
    s.site, s.component, s.week,
    s.supply_cum - s.demand_cum AS net_stock,
    min(later.week) FILTER (later.demand_cum > s.supply_cum) AS runout_week,
    greatest(
        coalesce(
            min(later.week_no - 1) FILTER (later.demand_cum > s.supply_cum), max(later.week_no)
        ) - min(s.week_no),
        0
    )::INTEGER AS cover_weeks
FROM stock s JOIN weekly_plans later
    ON NOT later.is_overall AND later.site IS NOT DISTINCT FROM s.site AND later.week >= s.week
GROUP BY ALL
