SELECT * FROM owner_fees ORDER BY total_fees_paid DESC, person_id, full_name LIMIT 10
