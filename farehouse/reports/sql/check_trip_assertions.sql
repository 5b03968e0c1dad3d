-- Staged rows once per assertion that they break.
-- needs: stage_trips
select 'dropoff_after_pickup' as check_name, trip_id, source_month
from stage_trips where not dropoff_datetime > pickup_datetime
union all
select 'positive_fares', trip_id, source_month
from stage_trips where not (fare_amount > 0 and total_amount > 0)
union all
select 'tip_outliers', trip_id, source_month
from stage_trips
where payment_type_id = 1 and fare_amount > 0
    and tip_amount::decimal(18, 6) >= 2.00005 * fare_amount::decimal(24, 6)
