-- Every ticket row, with the time from which a later row stands in its place.
SELECT ticket_id, license_plate, officer_id,
       CASE WHEN regexp_full_match(t.ticket_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
             AND t.ticket_time >= '0001'
            THEN TRY_CAST(t.ticket_time AS TIMESTAMP) END AS ticket_time,
       30 * if(school_zone_ind, 2, 1) * if(work_zone_ind, 2, 1) AS ticket_fee,
       timezone('UTC', t.landed_at) AS landed_at,
       CASE WHEN ticket_id IS NOT NULL THEN timezone('UTC', lead(t.landed_at) OVER (
           PARTITION BY ticket_id
           ORDER BY t.landed_at, license_plate NULLS FIRST, officer_id NULLS FIRST,
                    t.ticket_time NULLS FIRST, school_zone_ind NULLS FIRST, work_zone_ind NULLS FIRST))
       END AS replaced_at
FROM speeding_tickets t
QUALIFY license_plate IS NOT NULL AND officer_id IS NOT NULL
