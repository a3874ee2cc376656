SELECT ticket_month_str,
       count(DISTINCT license_plate) FILTER (is_new) AS new_plates,
       count(DISTINCT license_plate) FILTER (NOT is_new) AS returning_plates,
       count(*) FILTER (is_new) AS new_tickets,
       count(*) FILTER (NOT is_new) AS returning_tickets
FROM (
    SELECT *, ticket_month_str = min(ticket_month_str) OVER (PARTITION BY license_plate) AS is_new
    FROM dated_tickets
)
GROUP BY ticket_month_str
