SELECT person_id, count(*) AS tickets, CAST(sum(ticket_fee) AS BIGINT) AS total_fees
FROM (
    SELECT ticket_fee,
           (SELECT a.person_id
            FROM silver_automobiles a
            WHERE a.license_plate = t.license_plate AND a.landed_at <= t.ticket_time
            ORDER BY a.landed_at DESC, a.person_id DESC
            LIMIT 1) AS person_id
    FROM silver_tickets t
)
GROUP BY person_id
