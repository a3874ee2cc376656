SELECT first_name AS raw_first_name, last_name AS raw_last_name,
       concat_ws(' ', trim(first_name, ' '), trim(last_name, ' ')) AS full_name, count(*) AS row_count
FROM people_with_id
GROUP BY first_name, last_name
