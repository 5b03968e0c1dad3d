-- Trips and revenue of every known payment type.
-- needs: dim_payment, fact_trips
select
    payment_type_id, payment_type_name, count(trip_id) as trips,
    ifnull(sum(total_amount::decimal(38, 6)), 0)::double as revenue
from dim_payment left join fact_trips using (payment_type_id)
group by all
