-- Daily taxi mart per (trip_date, taxi_type, landing year, month, day),
-- sums taken as decimals and rounded half away from zero once.
WITH staged AS ({staged})
SELECT
    trip_date, taxi_type, year, month, day,
    COUNT(*) AS total_trips,
    CAST(SUM(passenger_count) AS DOUBLE) AS total_passengers,
    CAST(ROUND(SUM(CAST(trip_distance AS DECIMAL(38, 12))), 2) AS DOUBLE) AS total_miles,
    ROUND(AVG(trip_distance), 2) AS avg_trip_miles,
    ROUND(AVG(trip_duration_minutes), 2) AS avg_trip_duration_min,
    CAST(ROUND(SUM(CAST(total_amount AS DECIMAL(38, 12))), 2) AS DOUBLE) AS total_revenue,
    ROUND(AVG(total_amount), 2) AS avg_fare,
    CAST(ROUND(SUM(CAST(tip_amount AS DECIMAL(38, 12))), 2) AS DOUBLE) AS total_tips,
    ROUND(AVG(tip_amount), 2) AS avg_tip,
    CAST(ROUND(SUM(CAST(congestion_surcharge AS DECIMAL(38, 12))), 2) AS DOUBLE) AS total_congestion_surcharge,
    CAST(ROUND(SUM(CAST(airport_fee AS DECIMAL(38, 12))), 2) AS DOUBLE) AS total_airport_fees,
    CASE WHEN SUM(trip_duration_minutes) > 0
         THEN ROUND(SUM(trip_distance) / (SUM(trip_duration_minutes) / 60), 2) END AS avg_speed_mph,
    COUNT(*) FILTER (WHERE payment_type = 1) AS credit_card_trips,
    COUNT(*) FILTER (WHERE payment_type = 2) AS cash_trips
FROM staged
GROUP BY trip_date, taxi_type, year, month, day
ORDER BY trip_date, taxi_type, year, month, day
