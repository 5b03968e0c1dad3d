-- How much of each category falls before 6 am.
-- needs: dim_weather
select
    weather_category, count(*) as hours,
    round(mean(if(hour(weather_hour) < 6, 100, 0))::decimal(38, 10), 1)::double
        as pct_hours_midnight_to_6am
from dim_weather
group by all
