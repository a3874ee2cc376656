SELECT CAST(day AS DATE) AS ticket_date, count(t.ticket_date) AS tickets
FROM range(DATE '2020-01-01', DATE '2024-01-01', INTERVAL 1 DAY) AS calendar (day)
LEFT JOIN dated_tickets t ON t.ticket_date = CAST(day AS DATE)
GROUP BY day
