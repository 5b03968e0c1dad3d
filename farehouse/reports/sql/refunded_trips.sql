-- Valid trips that a row with negated amounts reverses.
-- needs: stage_trips
select
    source_month, count_if(refunded)::bigint as refunded_trips,
    sum(if(refunded, total_amount::decimal(38, 6), 0))::double as refunded_revenue,
    100 * refunded_revenue / fsum(total_amount) as refunded_pct
from (
    select distinct trip_id, source_month, total_amount, exists (
        select 1 from stage_trips as refund
        where refund.vendor_id is not distinct from charge.vendor_id
            and refund.pickup_datetime = charge.pickup_datetime
            and refund.dropoff_datetime = charge.dropoff_datetime
            and refund.pickup_zone_id = charge.pickup_zone_id
            and refund.dropoff_zone_id = charge.dropoff_zone_id
            and refund.trip_distance = charge.trip_distance
            and refund.fare_amount = -charge.fare_amount
            and refund.total_amount = -charge.total_amount
    ) as refunded
    from stage_trips as charge
    where is_valid
)
group by source_month
