-- Units and statuses by tier under each scenario's component totals.
-- uses: weekly_balance, commit_overlap, tier_fill_rates, customer_pools, queued_orders
WITH weeks AS (
    SELECT *, row_number() OVER (ORDER BY week DESC) AS from_end FROM weekly_balance
), capacities AS (
    SELECT
        scenario_id,
        least(
            coalesce(sum(supply_1), 0) * greatest(coalesce(supply_1_pct, 100), 0) // 100,
            coalesce(sum(supply_2), 0) * greatest(coalesce(supply_2_pct, 100), 0) // 100,
            (SELECT max(target_cum) FROM commit_overlap)
        ) AS capacity,
        unnest((SELECT list(priority) FROM tier_fill_rates)) AS priority
    FROM supply_scenarios LEFT JOIN weeks ON from_end > coalesce(delay_weeks, 0)
    GROUP BY scenario_id, supply_1_pct, supply_2_pct
), rates AS (
    SELECT
        scenario_id,
        priority,
        capacity + demand - sum(demand) OVER (PARTITION BY scenario_id ORDER BY priority)
            AS remaining,
        if(demand > 0, least(demand, greatest(remaining, 0))::DOUBLE / demand, 1) AS rate
    FROM capacities JOIN tier_fill_rates USING (priority)
), fills AS (
    SELECT
        scenario_id, priority, quantity,
        least(quantity, greatest(floor(demand * rate)::BIGINT - units_ahead, 0)) AS given
    FROM queued_orders JOIN customer_pools USING (priority, customer_name)
    JOIN rates USING (priority)
)
SELECT
    scenario_id,
    priority,
    sum(quantity)::BIGINT AS demand,
    sum(given)::BIGINT AS allocated,
    count(*) FILTER (given = quantity) AS full_count,
    count(*) FILTER (given > 0 AND given < quantity) AS partial_count,
    count(*) FILTER (given = 0 AND quantity > 0) AS unfulfilled_count
FROM fills
GROUP BY scenario_id, priority
