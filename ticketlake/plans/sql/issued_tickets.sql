-- Every combination of a ticket and a police officer's row.
SELECT t.*, p.full_name
FROM silver_tickets t
JOIN silver_people p ON t.officer_id = p.id
WHERE p.is_officer
