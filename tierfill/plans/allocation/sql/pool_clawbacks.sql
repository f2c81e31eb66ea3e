-- The peak and the falls of each customer's weekly pool.
-- uses: counted_orders, tier_waterfall
WITH own AS (
    SELECT priority, customer_name, week, sum(quantity) AS units FROM counted_orders GROUP BY ALL
), pools AS (
    SELECT
        priority, customer_name, week,
        floor(
            sum(coalesce(units, 0)) OVER (PARTITION BY priority, customer_name ORDER BY week)
            * if(demand_cum > 0, allocated_cum::DOUBLE / demand_cum, 1)
        )::BIGINT AS pool
    FROM (SELECT DISTINCT priority, customer_name FROM own)
    JOIN tier_waterfall USING (priority)
    LEFT JOIN own USING (priority, customer_name, week)
), falls AS (
    SELECT *, lag(pool, 1, 0) OVER (PARTITION BY priority, customer_name ORDER BY week) - pool
        AS fall
    FROM pools
)
SELECT
    priority,
    customer_name,
    max(pool) AS peak_pool,
    first(week ORDER BY pool DESC, week) AS peak_week,
    arg_max(pool, week) AS final_pool,
    count(*) FILTER (fall > 0) AS fall_count,
    sum(greatest(fall, 0))::BIGINT AS units_taken_back
FROM falls
GROUP BY priority, customer_name
