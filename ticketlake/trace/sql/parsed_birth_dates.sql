SELECT p.date_of_birth AS raw_date_of_birth,
       CASE WHEN regexp_full_match(p.date_of_birth, '\d{4}-\d\d-\d\d') AND p.date_of_birth >= '0001'
            THEN TRY_CAST(p.date_of_birth AS DATE) END AS date_of_birth,
       count(*) AS row_count
FROM people_with_id p
GROUP BY p.date_of_birth
