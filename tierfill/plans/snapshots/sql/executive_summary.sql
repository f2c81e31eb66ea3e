-- Weekly supply, demand, commit and allocated units from the newest extracts.
-- uses: run_reports, run_deliveries
WITH weeks AS (
    SELECT
        week,
        sum(if(status IS NULL AND product_type = 'Subcomponent_1', quantity, 0))::BIGINT
            AS supply_1,
        sum(if(status IS NULL AND product_type = 'Subcomponent_2', quantity, 0))::BIGINT
            AS supply_2,
        sum(if(status IS NOT NULL AND product_type = 'Advanced_Chip', quantity, 0))::BIGINT
            AS demand,
        sum(if(status IS NOT NULL, quantity, 0))::BIGINT AS ordered,
        sum(coalesce(allocated_qty, 0))::BIGINT AS allocated
    FROM (SELECT * FROM run_reports UNION ALL BY NAME SELECT * FROM run_deliveries)
    WHERE run_no = 0
    GROUP BY week
), targets AS (
    SELECT *, demand + lead(demand, 1, 0) OVER (ORDER BY week) AS target FROM weeks
)
SELECT
    week, supply_1, supply_2, demand,
    least(sum(supply_1) OVER so_far, sum(supply_2) OVER so_far, sum(target) OVER so_far)::BIGINT
        AS commit_cum,
    ordered, allocated
FROM targets
WINDOW so_far AS (ORDER BY week)
