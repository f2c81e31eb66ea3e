-- Each tier's demand, availability and allocation in every week.
-- uses: counted_orders, commit_overlap
WITH ordered AS (
    SELECT priority, week, sum(quantity) AS units FROM counted_orders GROUP BY ALL
), grid AS (
    SELECT week, commit_cum, unnest((SELECT list(DISTINCT priority) FROM ordered)) AS priority
    FROM commit_overlap
), running AS (
    SELECT
        grid.*,
        coalesce(units, 0)::BIGINT AS demand,
        sum(demand) OVER (PARTITION BY priority ORDER BY week)::BIGINT AS demand_cum
    FROM grid LEFT JOIN ordered USING (priority, week)
)
SELECT
    priority, week, demand, demand_cum,
    greatest(commit_cum - coalesce(sum(demand_cum) OVER before, 0), 0)::BIGINT AS available_cum,
    least(demand_cum, available_cum) AS allocated_cum
FROM running
WINDOW before AS (
    PARTITION BY week ORDER BY priority ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
