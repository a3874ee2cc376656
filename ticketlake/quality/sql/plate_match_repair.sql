WITH registered AS (
    SELECT DISTINCT license_plate AS plate,
           upper(regexp_replace(license_plate, '[^A-Za-z0-9]', '', 'g')) AS core
    FROM silver_automobiles
), missed AS (
    SELECT license_plate,
           upper(regexp_replace(license_plate, '[^A-Za-z0-9]', '', 'g')) AS core,
           count(*) AS tickets,
           CAST(sum(ticket_fee) AS BIGINT) AS total_fees
    FROM silver_tickets
    WHERE license_plate NOT IN (SELECT plate FROM registered)
    GROUP BY license_plate
)
SELECT license_plate, count(*) AS candidates, if(count(*) = 1, min(plate), NULL) AS repaired_plate,
       tickets, total_fees
FROM missed
JOIN registered USING (core)
WHERE core <> ''
GROUP BY license_plate, tickets, total_fees
