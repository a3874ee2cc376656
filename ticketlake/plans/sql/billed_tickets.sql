-- Every combination of a ticket, an automobile with its plate, and a row of that owner.
SELECT t.*, a.person_id, p.full_name, p.date_of_birth,
       greatest(t.landed_at, a.landed_at, p.landed_at) AS complete_at
FROM silver_tickets t
JOIN silver_automobiles a ON t.license_plate = a.license_plate
JOIN silver_people p ON a.person_id = p.id
