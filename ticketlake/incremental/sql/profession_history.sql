WITH sightings AS (
    SELECT id, landed_at, max(profession) AS profession FROM silver_people GROUP BY ALL
), changes AS (
    SELECT *
    FROM sightings
    WINDOW in_order AS (PARTITION BY id ORDER BY landed_at)
    QUALIFY row_number() OVER in_order = 1 OR profession IS DISTINCT FROM lag(profession) OVER in_order
)
SELECT id,
       landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY id ORDER BY landed_at) AS valid_to,
       profession,
       profession = 'POLICE OFFICER' AS is_officer
FROM changes
