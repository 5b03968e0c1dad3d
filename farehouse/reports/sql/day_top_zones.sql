-- The ten zones with most raw rows on one day.
select
    pu_location_id, count(*) as trips,
    round(favg(fare_amount)::decimal(38, 10), 2)::double as avg_fare
from yellow_trips
where date(pickup_datetime) = date '2024-01-15'
group by all
order by trips desc, pu_location_id nulls last
limit 10
