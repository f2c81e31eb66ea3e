-- uses: judged_files, scan_demand_extracts, scan_supply_extracts
WITH snapshots AS (
    SELECT kind, file_name, row_number() OVER by_age AS place, lead(file_name) OVER by_age AS next_file
    FROM judged_files WHERE usable
    WINDOW by_age AS (PARTITION BY kind ORDER BY modified_at, file_name)
), held AS (
    SELECT file_name, week, delivery_date, order_id, customer_name, product_type, quantity,
        count(*) AS copies
    FROM (FROM scan_demand_extracts UNION ALL BY NAME FROM scan_supply_extracts)
    GROUP BY ALL
), runs AS (
    SELECT *, place - row_number() OVER (
        PARTITION BY kind, week, delivery_date, order_id, customer_name, product_type, quantity, copies
        ORDER BY place
    ) AS run
    FROM held JOIN snapshots USING (file_name)
)
SELECT kind, week, delivery_date, order_id, customer_name, product_type, quantity,
    first(file_name ORDER BY place) AS from_file, last(next_file ORDER BY place) AS until_file, copies
FROM runs
GROUP BY kind, week, delivery_date, order_id, customer_name, product_type, quantity, copies, run
