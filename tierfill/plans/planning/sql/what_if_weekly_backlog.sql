-- The weekly commit with each scenario's supply.
-- uses: weekly_plans
WITH plan AS (
    SELECT * FROM weekly_plans WHERE is_overall
), grid AS (
    SELECT *, unnest((SELECT list(week_no) FROM plan)) AS week_no FROM supply_scenarios
), hundredths AS (
    SELECT
        scenario_id,
        grid.week_no,
        coalesce(sum(supply_a), 0) * greatest(coalesce(supply_1_pct, 100), 0) AS a,
        coalesce(sum(supply_b), 0) * greatest(coalesce(supply_2_pct, 100), 0) AS b
    FROM grid LEFT JOIN plan ON plan.week_no <= grid.week_no - coalesce(delay_weeks, 0)
    GROUP BY scenario_id, grid.week_no, supply_1_pct, supply_2_pct
)
SELECT
    scenario_id,
    week,
    (if(a < 0, a - 99, a) // 100)::BIGINT AS supply_a_cum,
    (if(b < 0, b - 99, b) // 100)::BIGINT AS supply_b_cum,
    least(supply_a_cum, supply_b_cum, target_cum) AS commit_cum,
    least(supply_a_cum, supply_b_cum, target_cum) - demand_cum AS backlog,
    CASE
        WHEN target_cum <= least(supply_a_cum, supply_b_cum) THEN '-'
        WHEN supply_a_cum <= supply_b_cum THEN 'Supply A'
        ELSE 'Supply B'
    END AS primary_constraint,
    least(supply_a_cum, supply_b_cum, target_cum) - plan.commit_cum AS commit_gain
FROM hundredths JOIN plan USING (week_no)
