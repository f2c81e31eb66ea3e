-- Each customer's open units by age in plan weeks.
-- uses: allocation_report, weekly_balance
WITH ages AS (
    SELECT week, row_number() OVER (ORDER BY week DESC) - 1 AS age FROM weekly_balance
), waiting AS (
    SELECT *, quantity - allocated_qty AS units FROM allocation_report JOIN ages USING (week)
)
SELECT
    priority,
    customer_name,
    sum(units)::BIGINT AS open_units,
    sum(if(age <= 4, units, 0))::BIGINT AS age_0_4,
    sum(if(age BETWEEN 5 AND 13, units, 0))::BIGINT AS age_5_13,
    sum(if(age BETWEEN 14 AND 26, units, 0))::BIGINT AS age_14_26,
    sum(if(age > 26, units, 0))::BIGINT AS age_over_26,
    min(week) AS oldest_week,
    sum(units::HUGEINT * age) / sum(units) AS mean_age
FROM waiting
WHERE units > 0
GROUP BY priority, customer_name
