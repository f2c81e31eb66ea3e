-- Surpluses matched to deficits, both largest first.
-- uses: planning_transactions
WITH balances AS (
    SELECT site, unnest(['A', 'B']) AS component, unnest([sum(a - c), sum(b - c)]) AS balance
    FROM planning_transactions WHERE site IS NOT NULL GROUP BY site
), queues AS (
    SELECT
        *,
        sum(abs(balance)) OVER (
            PARTITION BY component, sign(balance) ORDER BY abs(balance) DESC, site
        ) AS through,
        through - abs(balance) AS ahead
    FROM balances
)
SELECT
    component,
    giver.site AS from_site,
    taker.site AS to_site,
    (least(giver.through, taker.through) - greatest(giver.ahead, taker.ahead))::BIGINT AS units
FROM queues giver JOIN queues taker USING (component)
WHERE giver.balance > 0 AND taker.balance < 0 AND units > 0
