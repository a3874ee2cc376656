SELECT person_id,
       count(*) AS tickets_received,
       CAST(sum(ticket_fee) AS BIGINT) AS total_fees,
       count(*) FILTER (officer_id = person_id) AS self_issued,
       count(DISTINCT officer_id) FILTER (officer_id <> person_id) AS other_issuers
FROM (
    SELECT DISTINCT person_id, license_plate
    FROM silver_automobiles
    WHERE person_id IN (SELECT id FROM silver_people WHERE is_officer)
)
JOIN silver_tickets USING (license_plate)
GROUP BY person_id
