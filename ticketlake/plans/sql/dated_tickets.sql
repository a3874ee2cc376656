SELECT *, CAST(ticket_time AS DATE) AS ticket_date FROM silver_tickets WHERE ticket_time IS NOT NULL
