WITH versions AS (
    SELECT *,
           if(license_plate IS NULL OR officer_id IS NULL, 0, 30)
               * if(school_zone_ind, 2, 1) * if(work_zone_ind, 2, 1) AS fee,
           count(*) OVER (PARTITION BY ticket_id) AS deliveries,
           row_number() OVER (
               PARTITION BY ticket_id
               ORDER BY landed_at, license_plate NULLS FIRST, officer_id NULLS FIRST,
                        ticket_time NULLS FIRST, school_zone_ind NULLS FIRST, work_zone_ind NULLS FIRST
           ) AS place
    FROM speeding_tickets
)
SELECT concat_ws(',',
                 if(a.license_plate IS DISTINCT FROM z.license_plate, 'license_plate', NULL),
                 if(a.officer_id IS DISTINCT FROM z.officer_id, 'officer_id', NULL),
                 if(a.ticket_time IS DISTINCT FROM z.ticket_time, 'ticket_time', NULL),
                 if(a.school_zone_ind IS DISTINCT FROM z.school_zone_ind, 'school_zone_ind', NULL),
                 if(a.work_zone_ind IS DISTINCT FROM z.work_zone_ind, 'work_zone_ind', NULL)) AS changed,
       count(*) AS tickets,
       CAST(sum(a.fee) AS BIGINT) AS fees_before,
       CAST(sum(z.fee) AS BIGINT) AS fees_after
FROM versions a
JOIN versions z USING (ticket_id)
WHERE a.place = 1 AND z.place = z.deliveries AND changed <> ''
GROUP BY ALL
