-- Neighbouring delivery days with three or more days between them.
-- uses: spelled_dates
SELECT
    site,
    product_type,
    day AS last_delivery,
    lead(day) OVER (PARTITION BY site, product_type ORDER BY day) AS next_delivery,
    (next_delivery - day - 1)::INTEGER AS dry_days
FROM supply_deliveries JOIN spelled_dates USING (delivery_date)
WHERE site IS NOT NULL AND quantity > 0 AND product_type IN ('Subcomponent_1', 'Subcomponent_2')
GROUP BY site, product_type, day
QUALIFY dry_days >= 3
