-- Demand before 4 am on each day of the week.
-- needs: dated_trips
select
    iso_day_of_week, day_name, count(*) as trips, count(distinct pickup_date) as days,
    trips / days as avg_trips_per_day
from dated_trips
where hr < 4
group by iso_day_of_week, day_name
