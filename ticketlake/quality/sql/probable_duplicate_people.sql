-- DuckDB's edit distance counts bytes, so one edit is spelt out in characters.
WITH named AS (
    SELECT id, date_of_birth, upper(last_name) AS surname, upper(first_name) AS name,
           unnest(range(length(name) + 1)) AS cut
    FROM silver_people
    WHERE first_name <> '' AND last_name <> ''
)
SELECT a.id AS id_a, b.id AS id_b, min(if(a.name = b.name, 0, 1)) AS distance
FROM named a
JOIN named b USING (date_of_birth, surname, cut)
WHERE a.id < b.id
  AND left(a.name, cut) = left(b.name, cut)
  AND list_has_any([a.name[cut + 1:], a.name[cut + 2:]], [b.name[cut + 1:], b.name[cut + 2:]])
GROUP BY ALL
