-- Trips, revenue, duration and speed between boroughs.
-- needs: fact_trips, dim_zone
select
    origin.borough as pickup_borough, target.borough as dropoff_borough, count(*) as trips,
    sum(total_amount::decimal(38, 6))::double as revenue,
    favg(trip_minutes) as avg_minutes, favg(avg_speed_mph) as avg_speed_mph
from fact_trips
join dim_zone as origin on pickup_zone_id = origin.zone_id
join dim_zone as target on dropoff_zone_id = target.zone_id
group by all
