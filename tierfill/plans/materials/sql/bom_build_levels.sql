-- Each name's longest path to a bought component, and whether it reaches itself.
-- uses: bill_reach, bom_explosion
WITH levels AS (SELECT parent_type, max(max_depth) AS build_level FROM bom_explosion GROUP BY ALL)
SELECT parent_type AS product_type, build_level, bool_or(child_type = parent_type) AS in_loop
FROM bill_reach LEFT JOIN levels USING (parent_type)
GROUP BY ALL
UNION
SELECT child_type, 0, false FROM bill_reach
WHERE child_type NOT IN (SELECT parent_type FROM bill_reach)
