SELECT a.license_plate AS raw_license_plate, trim(a.license_plate, ' ') AS license_plate,
       count(*) AS row_count
FROM automobiles a
WHERE a.license_plate IS NOT NULL AND person_id IS NOT NULL
GROUP BY a.license_plate
