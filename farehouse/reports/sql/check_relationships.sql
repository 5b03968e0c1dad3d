-- Trips once per foreign key that its dimension lacks.
-- needs: fact_trips, dim_zone, dim_payment, dim_date
select trip_id, 'pickup_zone_id' as column_name, pickup_zone_id::varchar as missing_value
from fact_trips anti join dim_zone on pickup_zone_id = zone_id
union all
select trip_id, 'dropoff_zone_id', dropoff_zone_id::varchar
from fact_trips anti join dim_zone on dropoff_zone_id = zone_id
union all
select trip_id, 'payment_type_id', payment_type_id::varchar
from fact_trips anti join dim_payment using (payment_type_id)
union all
select trip_id, 'pickup_date', pickup_date::varchar
from fact_trips anti join dim_date on pickup_date = date_id
