SELECT *
FROM monthly_ticket_counts
WHERE ticket_year IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticket_year ORDER BY ticket_count DESC, ticket_month_str) = 1
