-- Every raw trip with its duration and the names of the validity rules that it breaks.
select
    *,
    round((date_diff('microsecond', pickup_datetime, dropoff_datetime) / 6e7)::decimal(38, 9), 2)
        ::double as minutes,
    concat_ws(
        ',',
        if(fare_amount > 0, null, 'fare'),
        if(total_amount > 0, null, 'total'),
        if(trip_distance between 0.1 and 200, null, 'distance'),
        if(minutes between 1 and 360, null, 'duration'),
        if(tip_amount <= 2 * fare_amount, null, 'tip'),
        if(strftime(pickup_datetime, '%Y-%m') = source_month, null, 'month'),
        if(pu_location_id is not null, null, 'pickup_zone'),
        if(do_location_id is not null, null, 'dropoff_zone')
    ) as reasons
from yellow_trips
