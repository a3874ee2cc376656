SELECT * REPLACE (timezone('UTC', landed_at) AS landed_at) FROM people WHERE id IS NOT NULL
