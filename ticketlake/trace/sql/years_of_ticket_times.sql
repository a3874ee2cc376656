SELECT raw_ticket_time, CAST(year(ticket_time) AS INT) AS ticket_year, row_count FROM parsed_ticket_times
