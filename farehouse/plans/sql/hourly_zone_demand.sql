-- Trips, mean fare and mean distance by listed pickup zone, hour of day and day type.
-- needs: dated_trips, dim_zone
select
    zone_id, borough, zone_name, hr as hour_of_day, is_weekend, count(*) as trips,
    round(favg(fare_amount)::decimal(38, 10), 2)::double as avg_fare,
    round(favg(trip_distance)::decimal(38, 10), 2)::double as avg_distance_miles
from dated_trips join dim_zone on pickup_zone_id = zone_id
group by all
