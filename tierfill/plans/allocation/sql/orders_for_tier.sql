-- The counted orders of the first tier.
-- uses: counted_orders
SELECT * EXCLUDE (site, booked_at) FROM counted_orders WHERE priority = 1
