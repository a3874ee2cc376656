SELECT person_id, full_name, CAST(sum(ticket_fee) AS BIGINT) AS total_fees_paid
FROM billed_tickets
GROUP BY ALL
