-- Each dated hour from 5 to 8 pm with trips and weather. The weekend flag is null off the calendar.
-- needs: fact_trips, dim_weather, dim_date
select
    source_month as month, pickup_date, pickup_hour, is_weekend, weather_category, count(*) as trips
from fact_trips
join dim_weather on pickup_hour = weather_hour
left join dim_date on pickup_date = date_id
where hour(pickup_hour) in (17, 18, 19)
group by all
