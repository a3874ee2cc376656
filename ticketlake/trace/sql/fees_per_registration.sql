SELECT license_plate, person_id, count(*) AS tickets, CAST(sum(ticket_fee) AS BIGINT) AS total_fees
FROM silver_tickets
JOIN silver_automobiles USING (license_plate)
GROUP BY ALL
