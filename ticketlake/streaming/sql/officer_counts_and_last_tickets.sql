SELECT officer_id, full_name, count(*) AS tickets_issued, max(ticket_time) AS last_ticket
FROM issued_tickets
GROUP BY ALL
