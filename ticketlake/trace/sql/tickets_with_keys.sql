SELECT * REPLACE (timezone('UTC', landed_at) AS landed_at)
FROM speeding_tickets
WHERE license_plate IS NOT NULL AND officer_id IS NOT NULL
