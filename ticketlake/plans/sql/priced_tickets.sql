SELECT *,
       CAST(year(ticket_time) AS INT) AS ticket_year,
       strftime(ticket_time, '%Y-%m') AS ticket_month_str,
       30 * if(school_zone_ind, 2, 1) * if(work_zone_ind, 2, 1) AS ticket_fee
FROM (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(ticket_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
              AND ticket_time >= '0001'
             THEN TRY_CAST(ticket_time AS TIMESTAMP) END AS ticket_time,
        timezone('UTC', landed_at) AS landed_at)
    FROM speeding_tickets
)
