WITH per_row AS (
    SELECT p.n, profession, count(a.person_id) AS owned, count(ticket_fee) AS matches,
           coalesce(sum(ticket_fee), 0) AS fees
    FROM (SELECT *, row_number() OVER () AS n FROM silver_people) p
    LEFT JOIN silver_automobiles a ON a.person_id = p.id
    LEFT JOIN silver_tickets t ON t.license_plate = a.license_plate
    GROUP BY ALL
)
SELECT profession,
       count(*) AS people,
       count(*) FILTER (owned > 0) AS owners,
       count(*) FILTER (matches > 0) AS ticketed,
       CAST(sum(matches) AS BIGINT) AS tickets,
       CAST(sum(fees) AS BIGINT) AS total_fees,
       sum(fees) / count(*) AS fees_per_person
FROM per_row
GROUP BY profession
