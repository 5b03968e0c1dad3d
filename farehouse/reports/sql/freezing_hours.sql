-- Freezing and observed hours of each month.
-- needs: dim_weather
select
    strftime(weather_hour, '%Y-%m') as month,
    count_if(weather_category = 'Freezing (0C-)')::bigint as freezing_hours, count(*) as hours
from dim_weather
group by all
