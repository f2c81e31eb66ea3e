-- Every date text in the facts and the extracts that spells a real day, with that day.
WITH texts AS (
    SELECT delivery_date FROM demand_orders
    UNION SELECT delivery_date FROM supply_deliveries
    UNION SELECT unnest(regexp_extract_all(line_text, '\d+[-/]\d+[-/]\d+')) FROM extract_lines
)
SELECT
    delivery_date,
    CASE
        WHEN regexp_full_match(delivery_date, '\d{4}-\d\d-\d\d') AND delivery_date >= '0001'
            THEN try_strptime(delivery_date, '%Y-%m-%d')
        WHEN regexp_full_match(delivery_date, '\d\d?/\d\d?/\d\d')
            THEN try_strptime(regexp_replace(delivery_date, '\d\d$', '20\0'), '%m/%d/%Y')
    END::DATE AS day
FROM texts
WHERE day IS NOT NULL
