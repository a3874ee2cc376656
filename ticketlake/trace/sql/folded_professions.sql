SELECT p.profession AS raw_profession, upper(trim(p.profession, ' ')) AS profession, count(*) AS row_count
FROM people_with_id p
GROUP BY p.profession
