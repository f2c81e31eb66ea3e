-- Targets and commits under both lookaheads.
-- uses: commit_overlap
WITH running AS (
    SELECT *, sum(demand) OVER (ORDER BY week)::BIGINT AS demand_cum FROM commit_overlap
)
SELECT
    week,
    demand_cum,
    coalesce(lead(demand_cum) OVER (ORDER BY week), demand_cum) AS shifted_target_cum,
    demand_cum + shifted_target_cum - first(demand_cum) OVER (ORDER BY week) AS overlap_target_cum,
    least(shifted_target_cum, supply_1_cum, supply_2_cum) AS shifted_commit_cum,
    least(overlap_target_cum, supply_1_cum, supply_2_cum) AS overlap_commit_cum,
    overlap_commit_cum - shifted_commit_cum AS commit_gap
FROM running
