-- Daily trips and their mean over the last seven days with trips.
-- needs: daily_totals
select
    pickup_date, trips,
    round(mean(trips) over (order by pickup_date rows 6 preceding)) as trips_7d_avg
from daily_totals
