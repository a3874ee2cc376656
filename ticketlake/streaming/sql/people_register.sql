SELECT id,
       full_name,
       upper(trim(p.profession, ' ')) AS profession,
       upper(trim(p.profession, ' ')) = 'POLICE OFFICER' AS is_officer,
       CASE WHEN regexp_full_match(p.date_of_birth, '\d{4}-\d\d-\d\d') AND p.date_of_birth >= '0001'
            THEN TRY_CAST(p.date_of_birth AS DATE) END AS date_of_birth,
       landed_at
FROM latest_people p
