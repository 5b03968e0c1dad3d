-- The average evening hour of each month and category.
-- needs: evening_hours
select month, weather_category, count(*) as hours, round(mean(trips)) as avg_trips_5_to_8pm
from evening_hours
group by all
