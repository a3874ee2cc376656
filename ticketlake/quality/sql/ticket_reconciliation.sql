WITH matched AS (
    SELECT ticket_month_str, ticket_fee,
           license_plate IS NOT NULL AND officer_id IS NOT NULL AS is_kept,
           (SELECT count(*) FROM silver_people WHERE is_officer AND id = t.officer_id) AS officers,
           (SELECT count(*)
            FROM silver_automobiles a
            JOIN silver_people ON id = person_id
            WHERE a.license_plate = t.license_plate) AS owners
    FROM priced_tickets t
)
SELECT ticket_month_str,
       count(*) AS raw_tickets,
       count(*) FILTER (is_kept) AS kept,
       count(*) FILTER (is_kept AND officers > 0) AS with_officer,
       CAST(sum(if(is_kept, officers, 0)) AS BIGINT) AS officer_matches,
       count(*) FILTER (is_kept AND owners > 0) AS with_owner,
       CAST(sum(if(is_kept, owners, 0)) AS BIGINT) AS owner_matches,
       CAST(sum(if(is_kept, ticket_fee, 0)) AS BIGINT) AS fees_issued,
       CAST(sum(if(is_kept, ticket_fee * owners, 0)) AS BIGINT) AS fees_billed
FROM matched
GROUP BY ticket_month_str
