SELECT CAST(row_number() OVER (ORDER BY ticket_year NULLS FIRST) AS INT) AS position,
       ticket_year,
       count(*) AS total_tickets
FROM silver_tickets
GROUP BY ticket_year
