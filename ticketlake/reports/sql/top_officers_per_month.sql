SELECT ticket_month_str,
       CAST(row_number() OVER (in_month ORDER BY count(*) DESC, officer_id, full_name) AS INT) AS rank,
       officer_id,
       full_name,
       count(*) AS tickets_issued,
       count(*) / sum(count(*)) OVER in_month AS share
FROM issued_tickets
WHERE ticket_time IS NOT NULL
GROUP BY ticket_month_str, officer_id, full_name
WINDOW in_month AS (PARTITION BY ticket_month_str)
QUALIFY rank <= 5
