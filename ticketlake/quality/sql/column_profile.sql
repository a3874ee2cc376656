WITH cells AS (
    SELECT 'people' AS table_name, column_name, value
    FROM people UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (id, first_name, last_name, profession, date_of_birth, address))
    UNION ALL
    SELECT 'automobiles', column_name, value
    FROM automobiles UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (person_id, license_plate, vin, color, year))
    UNION ALL
    SELECT 'speeding_tickets', column_name, value
    FROM speeding_tickets UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (license_plate, officer_id, ticket_time, remarks))
)
SELECT table_name,
       column_name,
       count(*) AS row_count,
       count(*) - count(value) AS nulls,
       count(*) FILTER (regexp_full_match(value, ' *')) AS blanks,
       count(*) FILTER (trim(value, ' ') <> '' AND (value LIKE ' %' OR value LIKE '% ')) AS padded,
       count(DISTINCT value) AS distinct_values,
       count(DISTINCT upper(trim(value, ' '))) AS distinct_folded,
       CAST(max(length(value)) AS INT) AS max_length
FROM cells
GROUP BY table_name, column_name
