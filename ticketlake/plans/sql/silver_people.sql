SELECT id,
       trim(p.first_name, ' ') AS first_name,
       trim(p.last_name, ' ') AS last_name,
       upper(trim(p.profession, ' ')) AS profession,
       CASE WHEN regexp_full_match(p.date_of_birth, '\d{4}-\d\d-\d\d') AND p.date_of_birth >= '0001'
            THEN TRY_CAST(p.date_of_birth AS DATE) END AS date_of_birth,
       address,
       timezone('UTC', p.landed_at) AS landed_at,
       concat_ws(' ', trim(p.first_name, ' '), trim(p.last_name, ' ')) AS full_name,
       upper(trim(p.profession, ' ')) = 'POLICE OFFICER' AS is_officer
FROM people p
WHERE id IS NOT NULL
