-- Monthly pickup-zone taxi mart; the busiest hour and weekday take the
-- smallest value on ties.
WITH staged AS ({staged}),
hours AS (
    SELECT year, month, taxi_type, pu_location_id, pickup_hour,
           row_number() OVER (PARTITION BY year, month, taxi_type, pu_location_id
                              ORDER BY COUNT(*) DESC, pickup_hour) AS rn
    FROM staged GROUP BY year, month, taxi_type, pu_location_id, pickup_hour
),
dows AS (
    SELECT year, month, taxi_type, pu_location_id, pickup_dow,
           row_number() OVER (PARTITION BY year, month, taxi_type, pu_location_id
                              ORDER BY COUNT(*) DESC, pickup_dow) AS rn
    FROM staged GROUP BY year, month, taxi_type, pu_location_id, pickup_dow
),
agg AS (
    SELECT year, month, taxi_type, pu_location_id,
        COUNT(*) AS pickup_trips,
        CAST(ROUND(SUM(CAST(trip_distance AS DECIMAL(38, 12))), 2) AS DOUBLE) AS pickup_total_miles,
        ROUND(AVG(trip_distance), 2) AS pickup_avg_miles,
        CAST(ROUND(SUM(CAST(total_amount AS DECIMAL(38, 12))), 2) AS DOUBLE) AS pickup_total_revenue,
        ROUND(AVG(total_amount), 2) AS pickup_avg_fare,
        ROUND(AVG(trip_duration_minutes), 2) AS pickup_avg_duration_min
    FROM staged GROUP BY year, month, taxi_type, pu_location_id
)
SELECT agg.*, h.pickup_hour AS peak_pickup_hour, d.pickup_dow AS peak_pickup_dow
FROM agg
JOIN hours h USING (year, month, taxi_type, pu_location_id)
JOIN dows d USING (year, month, taxi_type, pu_location_id)
WHERE h.rn = 1 AND d.rn = 1
ORDER BY year, month, taxi_type, pickup_trips DESC, pu_location_id
