SELECT ticket_year, ticket_month_str, count(*) AS ticket_count,
       CAST(sum(ticket_fee) AS BIGINT) AS total_fees
FROM silver_tickets
GROUP BY ALL
