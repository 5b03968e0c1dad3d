-- Each evening with rain.
-- needs: evening_hours
select pickup_date as day, is_weekend, count(*) as rain_hours, round(mean(trips)) as avg_trips
from evening_hours
where weather_category = 'Rain' and is_weekend is not null
group by all
