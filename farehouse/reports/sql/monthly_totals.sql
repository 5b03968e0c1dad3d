-- Days, trips, revenue and fares of each month with trips.
-- needs: daily_totals
select
    source_month, (source_month || '-01')::date as first_day, count(*) as days,
    sum(trips) as trips, mean(trips) as rate, fsum(revenue) as revenue, fsum(fares) as fares
from daily_totals
group by source_month
