SELECT officer_id, full_name, count(*) AS copies, tickets, total_fees
FROM officer_rows
JOIN (
    SELECT officer_id, count(*) AS tickets, CAST(sum(ticket_fee) AS BIGINT) AS total_fees
    FROM silver_tickets
    GROUP BY officer_id
) ON id = officer_id
GROUP BY ALL
