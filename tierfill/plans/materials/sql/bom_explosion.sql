-- All paths from each loop-free parent to the bought components.
-- uses: bill_reach
WITH RECURSIVE links AS (
    SELECT * FROM bill_of_materials WHERE units_per > 0
), blocked AS (
    SELECT parent_type FROM bill_reach
    WHERE child_type IN (SELECT parent_type FROM bill_reach WHERE parent_type = child_type)
), paths (parent_type, component, units, depth) AS (
    SELECT parent_type, child_type, units_per::HUGEINT, 1
    FROM links ANTI JOIN blocked USING (parent_type)
    UNION ALL
    SELECT p.parent_type, child_type, sum(units * units_per), depth + 1
    FROM paths p JOIN links l ON l.parent_type = p.component
    GROUP BY p.parent_type, child_type, depth
)
SELECT parent_type, component, sum(units)::BIGINT AS units_needed, max(depth) AS max_depth
FROM paths
WHERE component NOT IN (SELECT parent_type FROM links)
GROUP BY parent_type, component
