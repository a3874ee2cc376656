SELECT CAST(row_number() OVER (ORDER BY ticket_count DESC, ticket_month_str NULLS LAST) AS INT) AS rank,
       *
FROM monthly_ticket_counts
