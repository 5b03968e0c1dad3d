-- Every weather hour of a month with trips, with its trips, zero included.
-- needs: fact_trips, dim_weather
select
    weather_hour, strftime(weather_hour, '%Y-%m') as month, hour(weather_hour) as hr,
    isodow(weather_hour) > 5 as is_weekend, weather_category, count(trip_id) as trips
from dim_weather left join fact_trips on pickup_hour = weather_hour
where strftime(weather_hour, '%Y-%m') in (select source_month from fact_trips)
group by all
