SELECT ticket_id, ticket_time, ticket_fee, officer_id, issuer.full_name AS officer_name,
       license_plate, vin, color, person_id, holder.full_name AS owner_name
FROM silver_tickets
LEFT JOIN latest_vehicles USING (license_plate)
LEFT JOIN latest_people issuer ON issuer.id = officer_id
LEFT JOIN latest_people holder ON holder.id = person_id
