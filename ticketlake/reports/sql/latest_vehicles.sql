SELECT trim(a.license_plate, ' ') AS license_plate, vin, color, person_id
FROM automobiles a
WHERE a.license_plate IS NOT NULL AND person_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY trim(a.license_plate, ' ')
    ORDER BY landed_at DESC, person_id DESC, a.license_plate DESC, vin DESC NULLS LAST,
             color DESC NULLS LAST) = 1
