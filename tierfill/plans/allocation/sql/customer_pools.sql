-- Each customer's demand times their tier's rate, in whole units.
-- uses: counted_orders, tier_fill_rates
SELECT
    priority,
    customer_name,
    sum(quantity)::BIGINT AS demand,
    fill_rate,
    floor(sum(quantity)::BIGINT * fill_rate)::BIGINT AS pool
FROM counted_orders JOIN tier_fill_rates USING (priority)
GROUP BY priority, customer_name, fill_rate
