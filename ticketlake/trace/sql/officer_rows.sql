SELECT id, full_name FROM silver_people WHERE is_officer
