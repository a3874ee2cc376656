SELECT a.year AS raw_year,
       CASE WHEN regexp_full_match(a.year, '[[:space:]]*[+-]?\d+[[:space:]]*')
            THEN TRY_CAST(a.year AS INT) END AS year,
       count(*) AS row_count
FROM automobiles a
WHERE license_plate IS NOT NULL AND person_id IS NOT NULL
GROUP BY a.year
