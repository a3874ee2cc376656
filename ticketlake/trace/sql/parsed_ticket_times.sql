SELECT t.ticket_time AS raw_ticket_time,
       CASE WHEN regexp_full_match(t.ticket_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
             AND t.ticket_time >= '0001'
            THEN TRY_CAST(t.ticket_time AS TIMESTAMP) END AS ticket_time,
       count(*) AS row_count
FROM tickets_with_keys t
GROUP BY t.ticket_time
