SELECT ticket_date,
       tickets,
       CAST(sum(tickets) OVER (ORDER BY ticket_date ROWS 6 PRECEDING) AS BIGINT) AS tickets_7d,
       CASE WHEN ticket_date > DATE '2020-01-28'
            THEN avg(tickets) OVER (ORDER BY ticket_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
       END AS baseline,
       coalesce(tickets > 2 * baseline, false) AS is_spike
FROM study_days
