-- The weekly curves of each site and, where is_overall, of all sites together.
-- uses: planning_transactions
WITH totals AS (
    SELECT
        grouping(site) = 1 AS is_overall, site, week,
        sum(a)::BIGINT AS supply_a, sum(b)::BIGINT AS supply_b, sum(c)::BIGINT AS demand
    FROM planning_transactions
    GROUP BY GROUPING SETS ((site, week), (week))
), targets AS (
    SELECT
        *,
        row_number() OVER weeks AS week_no,
        lead(demand, 1, 0) OVER weeks + if(week_no = 1, demand, 0) AS target
    FROM totals
    WINDOW weeks AS (PARTITION BY is_overall, site ORDER BY week)
), running AS (
    SELECT
        *,
        sum(supply_a) OVER so_far::BIGINT AS a_cum,
        sum(supply_b) OVER so_far::BIGINT AS b_cum,
        sum(demand) OVER so_far::BIGINT AS demand_cum,
        sum(target) OVER so_far::BIGINT AS target_cum,
        least(a_cum, b_cum, target_cum) AS commit_cum
    FROM targets
    WINDOW so_far AS (PARTITION BY is_overall, site ORDER BY week)
)
SELECT
    *,
    commit_cum - lag(commit_cum, 1, 0) OVER (PARTITION BY is_overall, site ORDER BY week)
        AS commit_qty,
    commit_cum - demand_cum AS backlog,
    backlog < 0 AS is_backlogged,
    CASE
        WHEN commit_cum = target_cum THEN '-'
        WHEN a_cum <= b_cum THEN 'Supply A'
        ELSE 'Supply B'
    END AS primary_constraint
FROM running
