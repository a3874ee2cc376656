SELECT license_plate,
       min(ticket_date) FILTER (recent >= 3) AS first_reached,
       max(recent) AS peak_tickets,
       first(ticket_date ORDER BY recent DESC, ticket_date) AS peak_date,
       count(*) AS tickets
FROM (
    SELECT license_plate, ticket_date,
           count(*) OVER (PARTITION BY license_plate ORDER BY ticket_date
                          RANGE INTERVAL 364 DAY PRECEDING) AS recent
    FROM dated_tickets
)
GROUP BY license_plate
HAVING max(recent) >= 3
