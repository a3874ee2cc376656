SELECT CASE was_officer WHEN true THEN 'officer' WHEN false THEN 'civilian' ELSE 'unrecorded' END AS status,
       count(*) AS tickets,
       CAST(sum(ticket_fee) AS BIGINT) AS total_fees
FROM dated_tickets t
ASOF LEFT JOIN (
    SELECT id, landed_at, bool_or(is_officer IS TRUE) AS was_officer FROM silver_people GROUP BY ALL
) p ON t.officer_id = p.id AND t.ticket_time >= p.landed_at
GROUP BY ALL
UNION ALL
SELECT 'unknown_time', count(*), CAST(sum(ticket_fee) AS BIGINT)
FROM silver_tickets
WHERE ticket_time IS NULL
HAVING count(*) > 0
