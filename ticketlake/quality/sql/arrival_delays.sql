WITH delays AS (
    SELECT ticket_month_str,
           CAST(CAST(landed_at AS DATE) - ticket_date AS INT) AS delay,
           CAST(landed_at AS DATE) > last_day(ticket_date) AS is_late,
           100 * count(*) OVER (in_month ORDER BY delay) // count(*) OVER in_month AS reached
    FROM dated_tickets
    WINDOW in_month AS (PARTITION BY ticket_month_str)
)
SELECT ticket_month_str,
       count(*) AS tickets,
       count(*) FILTER (is_late) AS after_month_end,
       min(delay) FILTER (reached >= 50) AS median_delay,
       min(delay) FILTER (reached >= 99) AS p99_delay,
       max(delay) AS max_delay
FROM delays
GROUP BY ticket_month_str
