-- One row per order, however often it was sent.
SELECT * EXCLUDE (booked_at), min(booked_at) AS first_booked_at, count(*) AS copies
FROM demand_orders
GROUP BY ALL
