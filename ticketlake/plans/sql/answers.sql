SELECT question, rank, key, label, value
FROM leaders
JOIN (VALUES ('officers', 'Q1', 1), ('months', 'Q2', 3), ('spenders', 'Q3', 10))
     AS asked (section, question, places) USING (section)
WHERE rank <= places
