SELECT person_id,
       trim(a.license_plate, ' ') AS license_plate,
       vin,
       color,
       CASE WHEN regexp_full_match(a.year, '[[:space:]]*[+-]?\d+[[:space:]]*') THEN TRY_CAST(a.year AS INT) END AS year,
       timezone('UTC', a.landed_at) AS landed_at
FROM automobiles a
WHERE a.license_plate IS NOT NULL AND person_id IS NOT NULL
