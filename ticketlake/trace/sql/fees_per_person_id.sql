SELECT person_id, count(*) AS tickets, CAST(sum(ticket_fee) AS BIGINT) AS total_fees
FROM billed_tickets
GROUP BY person_id
