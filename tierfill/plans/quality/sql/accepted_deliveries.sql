-- The deliveries that may take part in an allocation.
SELECT * FROM supply_deliveries
WHERE week IS NOT NULL AND quantity >= 0
