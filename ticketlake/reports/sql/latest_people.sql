SELECT * REPLACE (timezone('UTC', p.landed_at) AS landed_at),
       concat_ws(' ', trim(first_name, ' '), trim(last_name, ' ')) AS full_name
FROM people p
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY p.landed_at DESC, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
             profession DESC NULLS LAST, date_of_birth DESC NULLS LAST, address DESC NULLS LAST) = 1
