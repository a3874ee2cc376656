SELECT CAST(row_number() OVER (ORDER BY tickets_issued DESC, officer_id, full_name) AS INT) AS rank, *
FROM officer_ticket_counts
QUALIFY rank <= 5
