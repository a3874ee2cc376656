SELECT officer_id,
       count(*) AS tickets,
       count(*) FILTER (strftime(ticket_time, '%M:%S') IN ('00:00', '30:00')) AS rounded,
       rounded / tickets AS share
FROM dated_tickets
GROUP BY officer_id
HAVING rounded >= 5 AND 5 * rounded >= tickets
