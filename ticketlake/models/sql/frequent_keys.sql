SELECT column_name, key_value, count(*) AS tickets
FROM silver_tickets UNPIVOT (key_value FOR column_name IN (license_plate, officer_id))
GROUP BY column_name, key_value
HAVING 100 * count(*) >= (SELECT count(*) FROM silver_tickets)
