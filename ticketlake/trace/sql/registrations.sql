SELECT license_plate, person_id FROM silver_automobiles
