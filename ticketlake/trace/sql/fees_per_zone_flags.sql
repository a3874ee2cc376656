SELECT school_zone_ind AS raw_school_zone_ind, work_zone_ind AS raw_work_zone_ind, ticket_fee,
       count(*) AS row_count
FROM silver_tickets
GROUP BY ALL
