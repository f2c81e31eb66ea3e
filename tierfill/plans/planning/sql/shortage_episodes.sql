-- Runs of a site's weeks with the same limiting component.
-- uses: site_weekly_summary
WITH marked AS (
    SELECT
        *,
        primary_constraint IS DISTINCT FROM lag(primary_constraint) OVER weeks AS turns,
        lead(week) OVER weeks IS NULL AS is_last
    FROM site_weekly_summary
    WINDOW weeks AS (PARTITION BY site ORDER BY week)
), numbered AS (
    SELECT *, sum(turns::INTEGER) OVER (PARTITION BY site ORDER BY week) AS episode FROM marked
)
SELECT
    site,
    min(week) AS first_week,
    max(week) AS last_week,
    primary_constraint,
    count(*) AS week_count,
    min(backlog) AS worst_backlog,
    first(week ORDER BY backlog, week) AS worst_week,
    count(*) FILTER (backlog < 0) AS backlogged_weeks,
    bool_or(is_last) AS ongoing
FROM numbered
WHERE primary_constraint <> '-'
GROUP BY site, episode, primary_constraint
