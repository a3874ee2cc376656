SELECT CAST(row_number() OVER (ORDER BY sum(ticket_fee) DESC, person_id) AS INT) AS rank,
       person_id,
       full_name,
       CAST(sum(ticket_fee) AS BIGINT) AS total_fees_paid
FROM corrected_tickets
JOIN latest_vehicles USING (license_plate)
JOIN latest_people ON id = person_id
GROUP BY person_id, full_name
QUALIFY rank <= 10
