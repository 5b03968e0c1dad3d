-- What a pickup in each listed zone is worth.
-- needs: fact_trips, dim_zone
with listed as (select * from fact_trips join dim_zone on pickup_zone_id = zone_id)
select
    zone_id, borough, zone_name, count(*) as trips,
    favg(fare_amount) as avg_fare, favg(total_amount) as revenue_per_trip,
    fsum(total_amount) / fsum(trip_minutes) as revenue_per_minute,
    favg(fare_amount) / (select favg(fare_amount) from listed) as fare_index
from listed
group by zone_id, borough, zone_name
