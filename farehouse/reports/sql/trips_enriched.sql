-- One wide row per trip.
-- needs: fact_trips, dim_zone, dim_payment, dim_date, dim_weather
select
    trip_id, pickup_datetime, total_amount,
    origin.borough as pickup_borough, origin.zone_name as pickup_zone_name,
    target.borough as dropoff_borough, target.zone_name as dropoff_zone_name,
    payment_type_name, day_name, is_weekend, weather_category, temperature_c
from fact_trips
left join dim_zone as origin on pickup_zone_id = origin.zone_id
left join dim_zone as target on dropoff_zone_id = target.zone_id
left join dim_payment using (payment_type_id)
left join dim_date on pickup_date = date_id
left join dim_weather on pickup_hour = weather_hour
