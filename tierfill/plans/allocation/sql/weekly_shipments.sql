-- Shipments by tier, stepping through the weeks with stock and open units carried forward.
-- uses: tier_waterfall, commit_overlap
WITH RECURSIVE arrivals AS (
    SELECT priority, week, dense_rank() OVER (ORDER BY week) AS week_no, t.demand, commit_cum
    FROM tier_waterfall t JOIN commit_overlap USING (week)
), steps (week_no, priority, week, shipped, shipped_cum, open_units) AS (
    SELECT DISTINCT 0::BIGINT, priority, '', 0::BIGINT, 0::BIGINT, 0::BIGINT FROM arrivals
    UNION ALL
    SELECT week_no, priority, week, sent, shipped_cum + sent, waiting - sent
    FROM (
        SELECT
            a.week_no, a.priority, a.week, s.shipped_cum,
            s.open_units + a.demand AS waiting,
            a.commit_cum - sum(s.shipped_cum) OVER () AS stock,
            sum(waiting) OVER (ORDER BY a.priority) - waiting AS ahead,
            least(waiting, greatest(stock - ahead, 0)) AS sent
        FROM steps s JOIN arrivals a ON a.priority = s.priority AND a.week_no = s.week_no + 1
    )
)
SELECT * EXCLUDE (week_no) FROM steps WHERE week_no > 0
