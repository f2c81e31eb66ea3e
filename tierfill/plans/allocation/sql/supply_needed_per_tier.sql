-- The extra components that would fill each tier and those before it.
-- uses: counted_orders, commit_overlap
WITH tiers AS (
    SELECT priority, sum(sum(quantity)) OVER (ORDER BY priority)::BIGINT AS required
    FROM counted_orders GROUP BY priority
)
SELECT
    *,
    greatest(required - (SELECT max(supply_1_cum) FROM commit_overlap), 0) AS extra_1,
    greatest(required - (SELECT max(supply_2_cum) FROM commit_overlap), 0) AS extra_2,
    required <= (SELECT max(target_cum) FROM commit_overlap) AS within_target
FROM tiers
