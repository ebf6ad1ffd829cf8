-- Valid trips with time buckets, both ends' zones, payment label and duration.
SELECT t.vendorid,
       t.tpep_pickup_datetime AS pickup_ts,
       t.tpep_dropoff_datetime AS dropoff_ts,
       CAST(t.tpep_pickup_datetime AS DATE) AS trip_date,
       date_trunc('hour', t.tpep_pickup_datetime) AS pickup_hour_ts,
       CAST(hour(t.tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       CAST(dayofweek(t.tpep_pickup_datetime) AS INTEGER) AS pickup_dow,
       t.passenger_count,
       CAST(CAST(t.trip_distance AS DECIMAL(18,2)) AS DOUBLE) AS trip_distance,
       t.pulocationid AS pickup_location_id,
       t.dolocationid AS dropoff_location_id,
       pz.borough AS pickup_borough, pz.zone AS pickup_zone,
       dz.borough AS dropoff_borough, dz.zone AS dropoff_zone,
       t.payment_type,
       CASE t.payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
            WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'Other' END AS payment_type_label,
       CAST(CAST(t.fare_amount AS DECIMAL(18,2)) AS DOUBLE) AS fare_amount,
       CAST(CAST(t.tip_amount AS DECIMAL(18,2)) AS DOUBLE) AS tip_amount,
       CAST(CAST(t.tolls_amount AS DECIMAL(18,2)) AS DOUBLE) AS tolls_amount,
       CAST(CAST(t.total_amount AS DECIMAL(18,2)) AS DOUBLE) AS total_amount,
       CAST(COALESCE(CAST(t.congestion_surcharge AS DECIMAL(18,2)), 0) AS DOUBLE) AS congestion_surcharge,
       CAST(COALESCE(CAST(t.airport_fee AS DECIMAL(18,2)), 0) AS DOUBLE) AS airport_fee,
       date_diff('microsecond', t.tpep_pickup_datetime, t.tpep_dropoff_datetime) / 60000000.0 AS trip_duration_min,
       t.source_file
FROM trip_conform t
LEFT JOIN zone_lookup_load pz ON pz.location_id = t.pulocationid
LEFT JOIN zone_lookup_load dz ON dz.location_id = t.dolocationid
WHERE t.tpep_pickup_datetime IS NOT NULL AND t.tpep_dropoff_datetime IS NOT NULL
  AND t.total_amount >= 0 AND t.trip_distance >= 0
