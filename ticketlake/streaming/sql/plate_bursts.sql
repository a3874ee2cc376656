WITH marked AS (
    SELECT *, ticket_time > lag(ticket_time) OVER in_order + INTERVAL 1 HOUR AS after_pause
    FROM dated_tickets
    WINDOW in_order AS (PARTITION BY license_plate ORDER BY ticket_time)
), counted AS (
    SELECT *,
           count(*) FILTER (after_pause) OVER (PARTITION BY license_plate ORDER BY ticket_time) AS burst
    FROM marked
)
SELECT license_plate,
       min(ticket_time) AS start_time,
       max(ticket_time) AS end_time,
       count(*) AS tickets,
       CAST(sum(ticket_fee) AS BIGINT) AS total_fees
FROM counted
GROUP BY license_plate, burst
HAVING count(DISTINCT ticket_time) > 1
