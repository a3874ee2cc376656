SELECT count(*) AS people, count(*) FILTER (is_officer) AS officers FROM silver_people
