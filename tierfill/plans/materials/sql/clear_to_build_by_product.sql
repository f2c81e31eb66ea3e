-- Each ordered product's least covered component.
-- uses: accepted_orders, accepted_deliveries, bom_explosion
WITH ordered AS (
    SELECT product_type, sum(quantity)::BIGINT AS demand
    FROM accepted_orders WHERE product_type IS NOT NULL GROUP BY ALL
), stock AS (
    SELECT product_type AS component, sum(quantity) AS delivered
    FROM accepted_deliveries GROUP BY ALL
), claims AS (
    SELECT
        product_type,
        component,
        sum(demand::HUGEINT * units_needed) OVER (PARTITION BY component) AS required,
        if(required > 0, least(coalesce(delivered, 0)::DOUBLE / required, 1), 1) AS coverage
    FROM ordered JOIN bom_explosion ON parent_type = product_type LEFT JOIN stock USING (component)
)
SELECT
    product_type, demand, coverage,
    floor(demand * coverage)::BIGINT AS buildable,
    CASE WHEN coverage < 1 THEN component END AS limiting_component
FROM ordered LEFT JOIN claims USING (product_type)
QUALIFY row_number() OVER (PARTITION BY product_type ORDER BY coverage, component) = 1
