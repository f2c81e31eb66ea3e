-- The good lines of all supply snapshots, with dates as written.
-- uses: judged_lines
SELECT
    file_name,
    fields[1] AS week, fields[2] AS delivery_date, fields[3] AS product_type,
    try_cast(fields[4] AS BIGINT) AS quantity
FROM judged_lines
WHERE kind = 'supply' AND good
