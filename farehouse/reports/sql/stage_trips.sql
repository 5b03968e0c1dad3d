-- Every raw trip with its key, duration and validity flag.
-- needs: judged_trips
select
    md5(concat_ws(
        '|', vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id,
        regexp_replace(fare_amount::varchar, '\.0$', ''),
        regexp_replace(total_amount::varchar, '\.0$', ''),
        regexp_replace(trip_distance::varchar, '\.0$', '')
    )) as trip_id,
    vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
    pu_location_id as pickup_zone_id, do_location_id as dropoff_zone_id,
    ifnull(payment_type, 5) as payment_type_id,
    fare_amount, tip_amount, tolls_amount, total_amount,
    ifnull(congestion_surcharge, 0) as congestion_surcharge, ifnull(airport_fee, 0) as airport_fee,
    minutes as trip_minutes, source_month, reasons = '' as is_valid
from judged_trips
