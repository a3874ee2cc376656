SELECT ticket_year, ticket_month_str, count(*) AS ticket_count FROM silver_tickets GROUP BY ALL
