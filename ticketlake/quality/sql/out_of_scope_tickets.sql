SELECT *
FROM (
    SELECT ticket_id, license_plate, officer_id, ticket_time,
           ticket_year NOT BETWEEN 2020 AND 2023 AS outside_period,
           EXISTS (
               SELECT 1
               FROM silver_automobiles a
               JOIN silver_people ON id = person_id
               WHERE a.license_plate = t.license_plate
                 AND make_date(year(date_of_birth) + 18, month(date_of_birth), 1)
                     + CAST(day(date_of_birth) - 1 AS INT) > t.ticket_date
           ) AS minor_owner
    FROM dated_tickets t
)
WHERE outside_period OR minor_owner
