WITH readings AS (
    SELECT speed_limit,
           if(school_zone_ind, if(work_zone_ind, 'both', 'school'),
              if(work_zone_ind, 'work', 'none')) AS zone,
           if(recorded_speed BETWEEN 1 AND 250, CAST(recorded_speed AS BIGINT), NULL) AS speed,
           speed - speed_limit AS excess
    FROM silver_tickets
), placed AS (
    SELECT *,
           100 * count(excess) OVER (road ORDER BY excess) // nullif(count(excess) OVER road, 0) AS reached
    FROM readings
    WINDOW road AS (PARTITION BY speed_limit, zone)
)
SELECT speed_limit,
       zone,
       count(*) AS tickets,
       count(*) - count(speed) AS no_reading,
       count(*) FILTER (speed <= speed_limit) AS not_speeding,
       min(excess) FILTER (reached >= 50) AS median_excess,
       min(excess) FILTER (reached >= 85) AS p85_excess,
       max(excess) AS max_excess
FROM placed
GROUP BY speed_limit, zone
