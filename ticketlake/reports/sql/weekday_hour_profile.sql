SELECT CAST(slot // 24 + 1 AS INT) AS weekday,
       CAST(slot % 24 AS INT) AS hour,
       count(ticket_time) AS tickets,
       count(*) FILTER (school_zone_ind) AS school_tickets,
       count(*) FILTER (work_zone_ind) AS work_tickets
FROM range(168) AS week (slot)
LEFT JOIN dated_tickets ON slot = (isodow(ticket_time) - 1) * 24 + hour(ticket_time)
GROUP BY slot
