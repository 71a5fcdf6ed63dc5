-- Staged trips from the downloaded trip rows: the landing rules (one time
-- pair per taxi type, valid times, zones, distance and fare) followed by
-- the staging rules (positive total, floors, defaults, duration, labels).
-- Used as the common input of the taxi mart reference queries.
SELECT
    taxi_type,
    CAST(pickup_datetime AS DATE) AS trip_date,
    CAST(year(fetched_at) AS INTEGER) AS year,
    CAST(month(fetched_at) AS INTEGER) AS month,
    CAST(day(fetched_at) AS INTEGER) AS day,
    CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
    CAST(dayofweek(pickup_datetime) AS INTEGER) AS pickup_dow,
    CAST(PULocationID AS BIGINT) AS pu_location_id,
    payment_type,
    greatest(coalesce(passenger_count, 0), 0) AS passenger_count,
    greatest(trip_distance, 0) AS trip_distance,
    date_diff('microsecond', pickup_datetime, dropoff_datetime) / 60000000.0 AS trip_duration_minutes,
    tip_amount,
    coalesce(congestion_surcharge, 0) AS congestion_surcharge,
    coalesce(airport_fee, 0) AS airport_fee,
    total_amount
FROM (
    SELECT *,
        CASE WHEN taxi_type = 'yellow' THEN tpep_pickup_datetime ELSE lpep_pickup_datetime END AS pickup_datetime,
        CASE WHEN taxi_type = 'yellow' THEN tpep_dropoff_datetime ELSE lpep_dropoff_datetime END AS dropoff_datetime
    FROM taxi_trips
) t
WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
  AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
  AND dropoff_datetime > pickup_datetime
  AND trip_distance > 0 AND fare_amount > 0 AND total_amount > 0
