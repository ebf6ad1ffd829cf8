-- Conformed trip records the trip fact leaves out, with the first broken rule.
SELECT * FROM (
    SELECT *, CASE WHEN tpep_pickup_datetime IS NULL THEN 'missing_pickup'
                   WHEN tpep_dropoff_datetime IS NULL THEN 'missing_dropoff'
                   WHEN total_amount IS NULL OR total_amount < 0 THEN 'bad_total'
                   WHEN trip_distance IS NULL OR trip_distance < 0 THEN 'bad_distance' END AS reason
    FROM trip_conform
) WHERE reason IS NOT NULL
