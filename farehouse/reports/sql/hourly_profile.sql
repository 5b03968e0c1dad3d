-- Trips per day in each hour, on weekdays and on weekends.
-- needs: hourly_rates
select
    hr as hour_of_day, if(is_weekend, 'Weekend', 'Weekday') as day_type, rate as avg_trips_per_day
from hourly_rates
