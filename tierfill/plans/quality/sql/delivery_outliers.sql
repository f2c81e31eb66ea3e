-- Deliveries more than three interquartile ranges above their site's and product's upper quartile.
WITH lots AS (
    SELECT * FROM supply_deliveries WHERE quantity > 0
), quartiles AS (
    SELECT
        site,
        product_type,
        list(quantity ORDER BY quantity)[(count(*) + 3) // 4] AS lower_quartile,
        list(quantity ORDER BY quantity)[(3 * count(*) + 3) // 4] AS upper_quartile
    FROM lots GROUP BY site, product_type
)
SELECT
    l.site, l.product_type, week, booked_at, quantity, lower_quartile, upper_quartile,
    quantity - upper_quartile - 3 * (upper_quartile - lower_quartile) AS excess
FROM lots l JOIN quartiles q
    ON l.site IS NOT DISTINCT FROM q.site AND l.product_type IS NOT DISTINCT FROM q.product_type
WHERE excess > 0
