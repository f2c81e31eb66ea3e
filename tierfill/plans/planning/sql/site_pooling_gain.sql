-- The sum of the sites' commits against the commit of their sums.
-- uses: planning_transactions
WITH totals AS (
    SELECT site, week, sum(a) AS a, sum(b) AS b, sum(c) AS c FROM planning_transactions GROUP BY ALL
), weeks AS (
    SELECT week, coalesce(lead(week) OVER (ORDER BY week), week) AS next_week
    FROM totals GROUP BY week
), sites AS (
    SELECT
        w.week,
        sum(if(t.week <= w.week, a, 0)) AS a_cum,
        sum(if(t.week <= w.week, b, 0)) AS b_cum,
        sum(c) AS target
    FROM weeks w JOIN totals t ON t.week <= w.next_week
    GROUP BY w.week, site
)
SELECT
    week,
    sum(least(a_cum, b_cum, target))::BIGINT AS separate_commit,
    least(sum(a_cum), sum(b_cum), sum(target))::BIGINT AS pooled_commit,
    pooled_commit - separate_commit AS gain,
    count(*) FILTER (least(a_cum, b_cum) < target) AS short_sites
FROM sites
GROUP BY week
