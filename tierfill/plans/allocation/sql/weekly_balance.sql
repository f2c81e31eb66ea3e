-- Component supply and finished-product demand of every week seen in either.
-- uses: counted_orders, accepted_deliveries
WITH supply AS (
    SELECT
        week,
        sum(quantity) FILTER (product_type = 'Subcomponent_1') AS first_units,
        sum(quantity) FILTER (product_type = 'Subcomponent_2') AS second_units
    FROM accepted_deliveries GROUP BY week
), ordered AS (
    SELECT week, sum(quantity) FILTER (product_type = 'Advanced_Chip') AS units
    FROM counted_orders GROUP BY week
)
SELECT
    week,
    coalesce(first_units, 0)::BIGINT AS supply_1,
    coalesce(second_units, 0)::BIGINT AS supply_2,
    coalesce(units, 0)::BIGINT AS demand
FROM supply FULL JOIN ordered USING (week)
