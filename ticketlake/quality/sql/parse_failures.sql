WITH checked (column_name, value, is_valid) AS (
    SELECT 'date_of_birth', date_of_birth,
           CAST(TRY_CAST(date_of_birth AS DATE) AS VARCHAR) = date_of_birth
           AND length(date_of_birth) = 10
    FROM people
    WHERE id IS NOT NULL
    UNION ALL
    SELECT 'year', year,
           regexp_full_match(year, '[[:space:]]*[+-]?\d+[[:space:]]*') AND TRY_CAST(year AS INT) IS NOT NULL
    FROM automobiles
    WHERE license_plate IS NOT NULL AND person_id IS NOT NULL
    UNION ALL
    SELECT 'ticket_time', ticket_time,
           CAST(TRY_CAST(ticket_time AS TIMESTAMP) AS VARCHAR) = ticket_time
           AND length(ticket_time) = 19
    FROM speeding_tickets
    WHERE license_plate IS NOT NULL AND officer_id IS NOT NULL
)
SELECT column_name,
       regexp_replace(regexp_replace(value, '[A-Za-z]', 'a', 'g'), '[0-9]', '9', 'g') AS shape,
       count(*) AS failures,
       min(value) AS example
FROM checked
WHERE value IS NOT NULL AND is_valid IS NOT TRUE
GROUP BY ALL
