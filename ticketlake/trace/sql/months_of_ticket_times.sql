SELECT raw_ticket_time, strftime(ticket_time, '%Y-%m') AS ticket_month_str, row_count
FROM parsed_ticket_times
