WITH months AS (
    SELECT year(ticket_date) AS year, month(ticket_date) AS month, sum(tickets) AS n
    FROM study_days
    GROUP BY ALL
), years AS (
    SELECT year, sum(n) AS total, max(n) AS peak FROM months GROUP BY year HAVING total > 0
)
SELECT CAST(month AS INT) AS month_of_year,
       CAST(sum(n) AS BIGINT) AS tickets,
       avg(12 * n / total) AS seasonal_index,
       CAST(count(*) FILTER (n = peak) AS INT) AS peak_years
FROM months
LEFT JOIN years USING (year)
GROUP BY month
