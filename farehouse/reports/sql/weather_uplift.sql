-- Weekday evening demand of each category against mild hours of the same month.
-- needs: evening_hours
with means as (
    select month, weather_category, count(*) as hours, mean(trips) as avg_trips
    from evening_hours
    where not is_weekend
    group by all
)
select means.*, 100 * (means.avg_trips / mild.avg_trips - 1) as uplift_pct
from means
left join means as mild on mild.month = means.month and mild.weather_category = 'Mild / dry'
