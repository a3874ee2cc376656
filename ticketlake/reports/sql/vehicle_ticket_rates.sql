WITH vehicles AS (
    SELECT DISTINCT license_plate, upper(trim(color, ' ')) AS color, year FROM silver_automobiles
), counted AS (
    SELECT license_plate, color, year, count(ticket_fee) AS n
    FROM vehicles
    LEFT JOIN silver_tickets USING (license_plate)
    GROUP BY ALL
)
SELECT color,
       year,
       count(*) AS vehicles,
       count(*) FILTER (n > 0) AS ticketed_vehicles,
       CAST(sum(n) AS BIGINT) AS tickets,
       avg(n) AS tickets_per_vehicle
FROM counted
GROUP BY color, year
