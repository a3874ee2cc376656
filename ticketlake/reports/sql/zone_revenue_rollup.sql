WITH zoned AS (
    SELECT ticket_time, ticket_fee,
           unnest(['all', if(school_zone_ind, if(work_zone_ind, 'both', 'school'),
                             if(work_zone_ind, 'work', 'none'))]) AS zone
    FROM silver_tickets
), placed AS (
    SELECT zone, ticket_fee,
           unnest(if(ticket_time IS NULL, ['unknown', 'all'],
                     [strftime(ticket_time, '%Y-%m'), strftime(ticket_time, '%Y'), 'all'])) AS period
    FROM zoned
)
SELECT period, zone, count(*) AS tickets, CAST(sum(ticket_fee) AS BIGINT) AS total_fees
FROM placed
GROUP BY period, zone
