-- The best split of each year's daily trips, found by trying every date.
-- needs: daily_totals
with sides as (
    select
        year(split.pickup_date)::int as year, split.pickup_date as step_date,
        if(day.pickup_date < split.pickup_date, day.trips, null) as earlier,
        if(day.pickup_date < split.pickup_date, null, day.trips) as later
    from daily_totals as split
    join daily_totals as day on year(day.pickup_date) = year(split.pickup_date)
)
select distinct on (year) year, step_date, mean(earlier) as mean_before, mean(later) as mean_after
from sides
group by year, step_date
having count(earlier) > 0
order by
    year, round(var_pop(earlier) * count(earlier) + var_pop(later) * count(later), 6), step_date
