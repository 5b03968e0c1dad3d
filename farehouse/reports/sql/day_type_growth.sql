-- Trips per day in each month, per day type.
-- needs: daily_totals, dim_date
select source_month, is_weekend, round(mean(trips)) as trips_per_day
from daily_totals join dim_date on pickup_date = date_id
group by all
