SELECT problem, key_value, count(*) AS row_count
FROM (
    SELECT if(officer_id IN (SELECT id FROM silver_people), 'not_an_officer', 'unknown_issuer'),
           officer_id
    FROM silver_tickets
    WHERE officer_id NOT IN (SELECT id FROM silver_people WHERE is_officer)
    UNION ALL
    SELECT 'unknown_plate', license_plate
    FROM silver_tickets
    WHERE license_plate NOT IN (SELECT license_plate FROM silver_automobiles)
    UNION ALL
    SELECT 'unknown_owner', person_id
    FROM silver_automobiles
    WHERE person_id NOT IN (SELECT id FROM silver_people)
) AS lost (problem, key_value)
GROUP BY ALL
