SELECT id AS officer_id,
       count(ticket_fee) AS tickets,
       CAST(coalesce(sum(ticket_fee), 0) AS BIGINT) AS total_fees,
       count(DISTINCT license_plate) AS plates,
       count(DISTINCT CAST(ticket_time AS DATE)) AS active_days,
       min(ticket_time) AS first_ticket,
       max(ticket_time) AS last_ticket,
       quantile_disc(CAST(recorded_speed AS BIGINT) - speed_limit, 0.5) AS median_excess
FROM (SELECT DISTINCT id FROM silver_people WHERE is_officer)
LEFT JOIN silver_tickets t ON t.officer_id = id
GROUP BY id
