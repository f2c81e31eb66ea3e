-- Each demand snapshot with the supply known when it was written, numbered from the newest as 1.
-- Run 0 pairs the newest demand with the newest supply.
-- uses: judged_files
WITH pairs AS (
    SELECT
        d.file_name AS demand_file, d.recency AS demand_recency,
        s.file_name AS supply_file, s.recency AS supply_recency,
        s.modified_at <= d.modified_at AS was_known
    FROM judged_files d JOIN judged_files s USING (usable)
    WHERE usable AND d.kind = 'demand' AND s.kind = 'supply'
)
SELECT
    row_number() OVER (ORDER BY demand_recency) AS run_no,
    demand_file,
    arg_min(supply_file, supply_recency) AS supply_file
FROM pairs WHERE was_known GROUP BY demand_file, demand_recency
UNION ALL
SELECT 0, demand_file, supply_file FROM pairs WHERE demand_recency = 1 AND supply_recency = 1
