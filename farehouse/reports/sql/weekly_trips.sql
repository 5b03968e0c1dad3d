-- Trips of February and March 2024 by the Monday of their week.
-- needs: daily_totals
select pickup_date - (isodow(pickup_date) - 1)::int as week_start, sum(trips)::bigint as trips
from daily_totals
where source_month in ('2024-02', '2024-03')
group by week_start
