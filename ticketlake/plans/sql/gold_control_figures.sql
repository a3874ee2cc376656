SELECT table_name, row_count, CAST(coalesce(total, 0) AS BIGINT) AS total
FROM (
    SELECT 'gold/officer_ticket_counts', count(*), sum(tickets_issued) FROM officer_ticket_counts
    UNION ALL SELECT 'gold/monthly_ticket_counts', count(*), sum(ticket_count) FROM monthly_ticket_counts
    UNION ALL SELECT 'gold/top_spenders', count(*), sum(total_fees_paid) FROM top_spenders
) AS figures (table_name, row_count, total)
