SELECT y.ticket_year,
       y.total_tickets,
       if(y.ticket_year > min(y.ticket_year) OVER (), coalesce(b.total_tickets, 0), NULL) AS previous,
       y.total_tickets - previous AS change,
       change / nullif(previous, 0) AS growth
FROM yearly_totals y
LEFT JOIN yearly_totals b ON b.ticket_year = y.ticket_year - 1
WHERE y.ticket_year IS NOT NULL
