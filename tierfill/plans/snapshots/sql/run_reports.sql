-- The order report of each run.
-- uses: snapshot_runs, extract_orders, run_deliveries, judged_lines
WITH master AS (
    SELECT fields[1] AS customer_name, try_cast(fields[2] AS INTEGER) AS tier, fields[3] AS segment
    FROM judged_lines WHERE kind = 'master' AND good
), counted AS (
    SELECT r.*, o.*, coalesce(tier, 99) AS priority, coalesce(segment, 'Unknown') AS market_segment
    FROM extract_orders o
    JOIN snapshot_runs r ON file_name = demand_file
    LEFT JOIN master USING (customer_name)
    WHERE week IS NOT NULL AND customer_name IS NOT NULL AND quantity >= 0
), plans AS (
    SELECT
        run_no,
        min(week) AS first_week,
        least(
            sum(if(product_type = 'Subcomponent_1', quantity, 0)),
            sum(if(product_type = 'Subcomponent_2', quantity, 0))
        ) AS buildable
    FROM (SELECT * FROM run_deliveries UNION ALL BY NAME SELECT run_no, week FROM counted)
    GROUP BY run_no
), measured AS (
    SELECT
        counted.*,
        least(
            buildable,
            sum(if(product_type = 'Advanced_Chip', quantity * if(week = first_week, 1, 2), 0))
                OVER (PARTITION BY run_no)
        ) AS capacity,
        sum(quantity) OVER (PARTITION BY run_no, priority) AS tier_demand,
        sum(quantity) OVER (PARTITION BY run_no ORDER BY priority) - tier_demand AS tiers_ahead,
        sum(quantity) OVER (PARTITION BY run_no, priority, customer_name) AS own_demand,
        sum(quantity) OVER (
            PARTITION BY run_no, priority, customer_name
            ORDER BY week, order_id, delivery_date, quantity, market_segment
            ROWS UNBOUNDED PRECEDING
        ) - quantity AS units_ahead
    FROM counted JOIN plans USING (run_no)
)
SELECT
    *,
    least(tier_demand, greatest(capacity - tiers_ahead, 0))::DOUBLE AS taken,
    floor(own_demand * if(tier_demand > 0, taken / tier_demand, 1))::BIGINT AS pool,
    least(quantity, greatest(pool - units_ahead, 0))::BIGINT AS allocated_qty,
    CASE allocated_qty WHEN quantity THEN 'Full' WHEN 0 THEN 'Unfulfilled' ELSE 'Partial' END
        AS status
FROM measured
