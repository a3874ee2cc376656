WITH placed AS (
    SELECT CAST(sum(ticket_fee) AS BIGINT) AS fees,
           10 * (row_number() OVER (ORDER BY sum(ticket_fee) DESC) - 1) // count(*) OVER () AS tenth
    FROM billed_tickets
    GROUP BY person_id
)
SELECT CAST(tenth + 1 AS INT) AS decile,
       count(*) AS owners,
       CAST(sum(fees) AS BIGINT) AS total_fees,
       min(fees) AS min_fees,
       max(fees) AS max_fees,
       sum(sum(fees)) OVER (ORDER BY tenth) / sum(sum(fees)) OVER () AS cumulative_share
FROM placed
GROUP BY tenth
