SELECT officer_id, full_name, count(*) AS tickets_issued FROM issued_tickets GROUP BY ALL
