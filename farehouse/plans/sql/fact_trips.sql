-- Each valid trip once; of its copies, the lowest.
-- needs: stage_trips
select distinct on (trip_id)
    trip_id, pickup_datetime, dropoff_datetime,
    time_bucket(interval 1 hour, pickup_datetime) as pickup_hour,
    date(pickup_datetime) as pickup_date,
    pickup_zone_id, dropoff_zone_id, payment_type_id, passenger_count, trip_distance, trip_minutes,
    fare_amount, tip_amount, tolls_amount, total_amount,
    if(payment_type_id = 1, round((tip_amount / fare_amount)::decimal(38, 12), 4)::double, null)
        as tip_pct,
    round((60 * trip_distance / trip_minutes)::decimal(38, 10), 1)::double as avg_speed_mph,
    source_month
from stage_trips
where is_valid
order by trip_id, tip_amount, tolls_amount nulls last, payment_type_id, passenger_count nulls last
