-- Growth of trips and revenue per day, overall and by day type.
-- needs: daily_totals
select
    *,
    100 * (trips_per_day / lag(trips_per_day) over months - 1) as trips_growth_pct,
    100 * (revenue_per_day / lag(revenue_per_day) over months - 1) as revenue_growth_pct
from (
    select
        source_month, ifnull(kind, 'All') as day_type,
        mean(trips) as trips_per_day, favg(revenue) as revenue_per_day
    from (select *, if(isodow(pickup_date) > 5, 'Weekend', 'Weekday') as kind from daily_totals)
    group by source_month, rollup (kind)
)
window months as (partition by day_type order by source_month)
