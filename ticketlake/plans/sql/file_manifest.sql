SELECT entity,
       count(file_name) AS files,
       CAST(coalesce(sum(strlen(content)), 0) AS BIGINT) AS total_bytes
FROM (VALUES ('people'), ('automobile'), ('speeding')) AS words (entity)
LEFT JOIN landing_files ON contains(file_name, entity)
GROUP BY entity
