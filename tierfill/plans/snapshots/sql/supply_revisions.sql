-- Each supply snapshot's weekly units against those of the snapshot before it.
-- uses: extract_deliveries
WITH totals AS (
    SELECT file_name, product_type AS component, week, sum(quantity) AS delivered
    FROM extract_deliveries
    WHERE week IS NOT NULL AND quantity >= 0
        AND product_type IN ('Subcomponent_1', 'Subcomponent_2')
    GROUP BY ALL
), grid AS (
    SELECT *, unnest((SELECT list(DISTINCT week) FROM totals)) AS week
    FROM (SELECT DISTINCT file_name, unnest(['Subcomponent_1', 'Subcomponent_2']) AS component
        FROM totals)
), revised AS (
    SELECT
        grid.*,
        coalesce(delivered, 0)::BIGINT AS units,
        units - lag(units) OVER (PARTITION BY component, week ORDER BY file_name) AS revision
    FROM grid LEFT JOIN totals USING (file_name, component, week)
)
SELECT *, sum(revision) OVER (PARTITION BY file_name, component ORDER BY week)::BIGINT
    AS revision_cum
FROM revised
