SELECT person_id,
       full_name,
       CAST(sum(if(complete_at < TIMESTAMP '2023-01-01', ticket_fee, 0)) AS BIGINT) AS fees_before,
       CAST(sum(ticket_fee) AS BIGINT) AS total_fees_paid
FROM billed_tickets
GROUP BY ALL
