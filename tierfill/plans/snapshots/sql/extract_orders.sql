-- The good lines of all demand snapshots, with dates as written.
-- uses: judged_lines
SELECT
    file_name, recency,
    fields[1] AS week, fields[2] AS delivery_date, fields[3] AS order_id,
    fields[4] AS customer_name, fields[5] AS product_type, try_cast(fields[6] AS BIGINT) AS quantity
FROM judged_lines
WHERE kind = 'demand' AND good
