SELECT * FROM priced_tickets WHERE license_plate IS NOT NULL AND officer_id IS NOT NULL
