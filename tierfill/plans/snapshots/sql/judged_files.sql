-- Every extract with its kind, whether it is usable, and its age rank among its like, newest first.
WITH kinds AS (
    SELECT
        *,
        CASE
            WHEN file_name GLOB 'supply_data_*.csv' THEN 'supply'
            WHEN file_name GLOB 'demand_data_*.csv' THEN 'demand'
            WHEN file_name = 'master_customer_tiers.csv' THEN 'master'
        END AS kind,
        coalesce(finished AND regexp_replace(header_line, '\r$', '') = CASE kind
            WHEN 'supply' THEN 'week,delivery_date,product_type,quantity'
            WHEN 'demand' THEN 'week,delivery_date,order_id,Customer,product_type,quantity'
            WHEN 'master' THEN 'Customer,Priority,Segment'
        END, false) AS usable
    FROM extract_files
)
SELECT
    *,
    row_number() OVER (PARTITION BY kind, usable ORDER BY modified_at DESC, file_name DESC)
        AS recency
FROM kinds
