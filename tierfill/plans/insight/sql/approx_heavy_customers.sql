-- Customers with at least one percent of their site's units.
-- uses: accepted_orders
SELECT
    site,
    customer_name,
    sum(quantity)::BIGINT AS units_estimate,
    sum(sum(quantity)) OVER (PARTITION BY site)::BIGINT AS site_units
FROM accepted_orders
GROUP BY site, customer_name
QUALIFY site_units > 0 AND units_estimate::HUGEINT * 100 >= site_units
