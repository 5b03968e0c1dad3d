-- Trips without weather, grouped by month and by the last reading before them.
-- needs: fact_trips, dim_weather
select
    source_month as month, min(pickup_hour) as first_hour, max(pickup_hour) as last_hour,
    count(*) as trips
from fact_trips asof left join dim_weather on pickup_hour >= weather_hour
where pickup_hour is distinct from weather_hour
group by source_month, weather_hour
