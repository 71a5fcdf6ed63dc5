-- Staged trips per taxi type and equal-width distance bucket
-- (lo 0, hi 20 miles, 10 buckets; 0 below, 11 at or above 20).
WITH staged AS ({staged})
SELECT taxi_type,
       CAST(CASE WHEN trip_distance < 0 THEN 0
                 WHEN trip_distance >= 20 THEN 11
                 ELSE floor(trip_distance / 20 * 10) + 1 END AS BIGINT) AS distance_bucket,
       COUNT(*) AS trips
FROM staged
GROUP BY 1, 2
