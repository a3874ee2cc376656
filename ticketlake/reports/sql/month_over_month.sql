WITH months AS (
    SELECT ticket_month_str, date_trunc('month', ticket_date) AS month, count(*) AS ticket_count
    FROM dated_tickets
    GROUP BY ALL
)
SELECT m.ticket_month_str,
       m.ticket_count,
       if(m.month > min(m.month) OVER (), coalesce(b.ticket_count, 0), NULL) AS previous,
       m.ticket_count - previous AS change
FROM months m
LEFT JOIN months b ON b.month = m.month - INTERVAL 1 MONTH
