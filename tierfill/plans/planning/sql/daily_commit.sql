-- Each site's commit on every calendar day, looking seven days ahead.
-- uses: planning_transactions
WITH calendar AS (
    SELECT site, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM planning_transactions GROUP BY site
), days AS (
    SELECT site, day, sum(a) AS a, sum(b) AS b, sum(c) AS c
    FROM (
        SELECT site, day, a, b, c FROM planning_transactions
        UNION ALL SELECT *, 0, 0, 0 FROM calendar
    )
    GROUP BY site, day
)
SELECT
    site,
    day AS plan_date,
    sum(a) OVER so_far::BIGINT AS supply_a_cum,
    sum(b) OVER so_far::BIGINT AS supply_b_cum,
    sum(c) OVER so_far::BIGINT AS demand_cum,
    sum(c) OVER (so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 7 FOLLOWING)::BIGINT AS target_cum,
    least(supply_a_cum, supply_b_cum, target_cum) AS commit_cum,
    commit_cum - demand_cum AS backlog,
    CASE
        WHEN commit_cum = target_cum THEN '-'
        WHEN supply_a_cum <= supply_b_cum THEN 'Supply A'
        ELSE 'Supply B'
    END AS primary_constraint
FROM days
WINDOW so_far AS (PARTITION BY site ORDER BY day)
