-- Ordered products without a bill, with a loop in it, or with a component that never came.
-- uses: accepted_orders, accepted_deliveries, bom_explosion
WITH missing AS (
    SELECT parent_type AS product_type, min(component) AS missing_component
    FROM bom_explosion
    ANTI JOIN (SELECT product_type AS component FROM accepted_deliveries WHERE quantity > 0)
        USING (component)
    GROUP BY parent_type
), ordered AS (
    SELECT product_type, sum(quantity)::BIGINT AS demand
    FROM accepted_orders WHERE product_type IS NOT NULL GROUP BY product_type
)
SELECT
    product_type,
    demand,
    CASE
        WHEN product_type NOT IN (SELECT parent_type FROM bill_of_materials WHERE units_per > 0)
            THEN 'no_bill'
        WHEN product_type NOT IN (SELECT parent_type FROM bom_explosion) THEN 'loop'
        WHEN missing_component IS NOT NULL THEN 'undelivered'
    END AS reason,
    missing_component
FROM ordered LEFT JOIN missing USING (product_type)
WHERE reason IS NOT NULL
