-- Every pair of a name and a name it reaches through one or more links.
WITH RECURSIVE reach (parent_type, child_type) AS (
    SELECT parent_type, child_type FROM bill_of_materials WHERE units_per > 0
    UNION
    SELECT r.parent_type, b.child_type
    FROM reach r JOIN bill_of_materials b ON b.parent_type = r.child_type AND units_per > 0
)
SELECT * FROM reach
