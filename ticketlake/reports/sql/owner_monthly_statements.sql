WITH months AS (
    SELECT person_id, ticket_month_str, date_trunc('month', ticket_time) AS month,
           count(*) AS tickets, CAST(sum(ticket_fee) AS BIGINT) AS fees
    FROM billed_tickets
    WHERE ticket_time IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (month),
       CAST(sum(fees) OVER history AS BIGINT) AS fees_to_date,
       CAST(sum(fees) OVER (history RANGE INTERVAL 11 MONTH PRECEDING) AS BIGINT) AS fees_12m
FROM months
WINDOW history AS (PARTITION BY person_id ORDER BY month)
