SELECT ticket_id, ticket_year, ticket_month_str, ticket_fee FROM silver_tickets
