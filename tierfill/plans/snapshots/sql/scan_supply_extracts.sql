-- All supply snapshots, typed.
-- uses: extract_deliveries, spelled_dates
SELECT file_name, week, day AS delivery_date, product_type, quantity
FROM extract_deliveries LEFT JOIN spelled_dates USING (delivery_date)
