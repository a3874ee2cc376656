SELECT CAST(row_number() OVER (ORDER BY ticket_month_str NULLS FIRST) AS INT) AS position, *
FROM monthly_ticket_counts
