SELECT DISTINCT ticket_id, license_plate, officer_id, ticket_time, school_zone_ind, work_zone_ind
FROM speeding_tickets
WHERE license_plate IS NOT NULL AND officer_id IS NOT NULL
