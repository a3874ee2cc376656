WITH keyed (table_name, key_value, version, landed_at) AS (
    SELECT 'people', id, json_array(first_name, last_name, profession, date_of_birth, address), landed_at
    FROM people
    UNION ALL
    SELECT 'automobiles', trim(license_plate, ' '),
           json_array(person_id, license_plate, vin, color, year), landed_at
    FROM automobiles
    WHERE person_id IS NOT NULL
    UNION ALL
    SELECT 'speeding_tickets', CAST(ticket_id AS VARCHAR),
           json_array(license_plate, officer_id, ticket_time, school_zone_ind, work_zone_ind,
                      speed_limit, recorded_speed, remarks),
           landed_at
    FROM speeding_tickets
)
SELECT table_name,
       key_value,
       count(*) AS row_count,
       count(DISTINCT version) AS versions,
       timezone('UTC', min(landed_at)) AS first_landed,
       timezone('UTC', max(landed_at)) AS last_landed
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY table_name, key_value
HAVING count(*) > 1
