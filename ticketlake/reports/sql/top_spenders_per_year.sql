SELECT ticket_year,
       person_id,
       full_name,
       CAST(sum(ticket_fee) AS BIGINT) AS total_fees_paid,
       CAST(rank() OVER (PARTITION BY ticket_year ORDER BY sum(ticket_fee) DESC) AS INT) AS rank
FROM billed_tickets
WHERE ticket_time IS NOT NULL
GROUP BY ticket_year, person_id, full_name
QUALIFY rank <= 10
