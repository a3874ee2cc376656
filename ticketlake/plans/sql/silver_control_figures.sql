SELECT 'people_rows' AS metric, CAST(NULL AS INT) AS ticket_year, count(*) AS value FROM silver_people
UNION ALL SELECT 'officers', NULL, count(*) FROM silver_people WHERE is_officer
UNION ALL SELECT 'automobile_rows', NULL, count(*) FROM silver_automobiles
UNION ALL SELECT 'ticket_rows', NULL, count(*) FROM silver_tickets
UNION ALL SELECT 'year_rows', ticket_year, count(*) FROM silver_tickets GROUP BY ticket_year
