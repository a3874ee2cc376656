WITH holders AS (
    SELECT license_plate, landed_at, list_sort(list(DISTINCT person_id)) AS party FROM silver_automobiles GROUP BY ALL
), sales AS (
    SELECT *
    FROM holders
    QUALIFY party IS DISTINCT FROM lag(party) OVER (PARTITION BY license_plate ORDER BY landed_at)
), periods AS (
    SELECT *, lead(landed_at) OVER (PARTITION BY license_plate ORDER BY landed_at) AS valid_to FROM sales
)
SELECT license_plate, landed_at AS valid_from, valid_to, person_id, person_id = party[-1] AS is_billed
FROM (SELECT *, unnest(party) AS person_id FROM periods)
