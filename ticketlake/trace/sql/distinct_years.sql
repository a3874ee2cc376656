SELECT DISTINCT ticket_year FROM silver_tickets
