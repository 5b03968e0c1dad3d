-- Trips, revenue and fares of each day with trips.
-- needs: fact_trips
select
    source_month, pickup_date, count(*) as trips,
    fsum(total_amount) as revenue, fsum(fare_amount) as fares
from fact_trips
group by all
