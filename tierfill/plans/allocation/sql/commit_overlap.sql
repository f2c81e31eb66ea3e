-- The clear-to-build curve under the overlapping lookahead.
-- uses: weekly_balance
WITH ahead AS (SELECT *, lead(demand, 1, 0) OVER (ORDER BY week) AS next_demand FROM weekly_balance)
SELECT
    week,
    demand,
    next_demand,
    demand + next_demand AS target,
    sum(supply_1) OVER (ORDER BY week)::BIGINT AS supply_1_cum,
    sum(supply_2) OVER (ORDER BY week)::BIGINT AS supply_2_cum,
    sum(demand + next_demand) OVER (ORDER BY week)::BIGINT AS target_cum,
    least(supply_1_cum, supply_2_cum, target_cum) AS commit_cum
FROM ahead
