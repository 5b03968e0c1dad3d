-- Trips and revenue per dated hour and pickup borough, with the hour's weather.
-- needs: fact_trips, dim_zone, dim_weather
select
    pickup_hour, borough, weather_category, count(*) as trips,
    sum(total_amount::decimal(38, 6))::double as revenue
from fact_trips
join dim_zone on pickup_zone_id = zone_id
left join dim_weather on pickup_hour = weather_hour
group by all
