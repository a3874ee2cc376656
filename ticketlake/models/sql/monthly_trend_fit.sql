-- Each calendar month is seen in the same four years, so the slope is that on the year, per month.
WITH months AS (
    SELECT 12 * (year(ticket_date) - 2020) + month(ticket_date) - 1 AS t,
           CAST(sum(tickets) AS BIGINT) AS ticket_count
    FROM study_days
    GROUP BY ALL
), terms AS (
    SELECT t, ticket_count,
           avg(ticket_count) OVER (PARTITION BY t % 12) AS level,
           regr_slope(ticket_count, t // 12) OVER () / 12 AS slope
    FROM range(60) AS horizon (t)
    LEFT JOIN months USING (t)
)
SELECT printf('%d-%02d', 2020 + t // 12, t % 12 + 1) AS ticket_month_str,
       ticket_count,
       level + slope * (12 * (t // 12) - 18) AS fitted,
       slope
FROM terms
