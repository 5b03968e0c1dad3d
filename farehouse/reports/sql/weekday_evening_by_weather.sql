-- The average weekday evening hour of each month and category.
-- needs: evening_hours
select month, weather_category, count(*) as hours, round(mean(trips)) as avg_trips
from evening_hours
where not is_weekend
group by all
