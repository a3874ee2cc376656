WITH explained (table_name, reason) AS (
    SELECT 'people', if(id IS NULL, 'id', '') FROM people
    UNION ALL
    SELECT 'automobiles', concat_ws(',', if(license_plate IS NULL, 'license_plate', NULL),
                                    if(person_id IS NULL, 'person_id', NULL))
    FROM automobiles
    UNION ALL
    SELECT 'speeding_tickets', concat_ws(',', if(license_plate IS NULL, 'license_plate', NULL),
                                         if(officer_id IS NULL, 'officer_id', NULL))
    FROM speeding_tickets
)
SELECT table_name, reason, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS share
FROM explained
GROUP BY table_name, reason
QUALIFY reason <> ''
