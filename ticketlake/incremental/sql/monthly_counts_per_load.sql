SELECT load_no, strftime(ticket_time, '%Y-%m') AS ticket_month_str, count(*) AS ticket_count
FROM ticket_versions
JOIN (VALUES (1, TIMESTAMP '2023-01-01'), (2, TIMESTAMP '2024-01-01'), (3, TIMESTAMP 'infinity'))
     AS loads (load_no, cut) ON landed_at < cut AND coalesce(replaced_at >= cut, true)
GROUP BY ALL
