SELECT person_id,
       count(*) AS matches,
       CAST(sum(ticket_fee) AS BIGINT) AS total_fees,
       count(*) FILTER (a.landed_at > t.landed_at) AS waited
FROM silver_tickets t
JOIN silver_automobiles a USING (license_plate)
GROUP BY person_id
