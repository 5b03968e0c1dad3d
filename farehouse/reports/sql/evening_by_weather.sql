-- The average evening hour of each category.
-- needs: evening_hours
select weather_category, count(*) as hours, round(mean(trips)) as avg_trips_5_to_8pm
from evening_hours
group by all
