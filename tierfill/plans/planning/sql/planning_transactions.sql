-- Usable planning records in whole units, with what each adds to A, B and C.
SELECT
    feed,
    strftime(delivery_date, '%G-W%V') AS week,
    delivery_date::DATE AS day,
    product_type,
    trunc(quantity)::BIGINT AS units,
    site,
    if(feed = 'supply' AND product_type = 'A', units, 0) AS a,
    if(feed = 'supply' AND product_type = 'B', units, 0) AS b,
    if(feed = 'demand' AND product_type = 'C', units, 0) AS c
FROM planning_records
WHERE feed IN ('supply', 'demand') AND delivery_date IS NOT NULL
    AND CASE WHEN isnan(quantity) THEN false ELSE abs(quantity) <= 1e12 END
