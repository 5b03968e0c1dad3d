-- Each month's rejections and trips, first without the rule on tips and then with it.
-- needs: judged_trips
with judged as (
    select *, reasons = '' or (stage = 'before' and reasons = 'tip') as is_valid
    from judged_trips, (values ('before'), ('after')) as stages(stage)
), settled as (
    select *, is_valid and 1 = row_number() over (
        partition by
            stage, is_valid, vendor_id, pickup_datetime, dropoff_datetime, pu_location_id,
            do_location_id, fare_amount, total_amount, trip_distance
        order by tip_amount nulls last, tolls_amount nulls last, ifnull(payment_type, 5)
    ) as is_kept
    from judged
)
select
    stage, source_month,
    count(*) filter (not is_valid) as invalid_rows, invalid_rows as rejected_rows,
    count(*) filter (is_kept) as trips,
    sum(if(is_kept, total_amount::decimal(38, 6), 0))::double as revenue,
    count(*) filter (
        if(is_kept and payment_type = 1, round((tip_amount / fare_amount)::decimal(38, 12), 4), 0) > 2
    ) as tip_outliers
from settled
group by stage, source_month
