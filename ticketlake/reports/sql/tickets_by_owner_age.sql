SELECT ticket_year,
       CASE WHEN date_of_birth <= ticket_time
            THEN (CAST(strftime(ticket_time, '%Y%m%d') AS INT)
                  - CAST(strftime(date_of_birth, '%Y%m%d') AS INT)) // 100000 * 10
       END AS age_band,
       count(*) AS tickets,
       count(DISTINCT person_id) AS owners,
       CAST(sum(ticket_fee) AS BIGINT) AS total_fees
FROM billed_tickets
WHERE ticket_time IS NOT NULL
GROUP BY ALL
