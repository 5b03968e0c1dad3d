-- Rows that break only the month rule, and the trips among them that no valid row stands for.
-- needs: judged_trips
with keyed as (
    select *, concat_ws(
        '|', vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id,
        fare_amount, total_amount, trip_distance
    ) as trip
    from judged_trips
)
select
    pickup_month, sum(copies)::bigint as misfiled_rows, count_if(lost)::bigint as lost_trips,
    sum(if(lost, total_amount::decimal(38, 6), 0))::double as lost_revenue
from (
    select
        strftime(pickup_datetime, '%Y-%m') as pickup_month, total_amount, count(*) as copies,
        trip not in (select trip from keyed where reasons = '') as lost
    from keyed
    where reasons = 'month'
    group by trip, pickup_month, total_amount
)
group by pickup_month
