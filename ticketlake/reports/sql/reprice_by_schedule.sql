WITH candidates AS (
    SELECT *, unnest((SELECT list(DISTINCT schedule_name) FROM fee_schedules)) AS schedule_name
    FROM dated_tickets
)
SELECT t.schedule_name,
       ticket_year,
       count(*) AS tickets,
       count(rate_id) AS repriced,
       CAST(sum(ticket_fee) AS BIGINT) AS standard_fees,
       CAST(sum(coalesce(if(school_zone_ind, if(work_zone_ind, both_fee, school_fee),
                            if(work_zone_ind, work_fee, base_fee)),
                         ticket_fee)) AS BIGINT) AS scheduled_fees
FROM candidates t
ASOF LEFT JOIN fee_schedules s ON t.schedule_name = s.schedule_name AND t.ticket_date >= s.valid_from
GROUP BY ALL
