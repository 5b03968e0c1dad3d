-- Total trips, total revenue and mean fare.
-- needs: fact_trips
select
    count(*) as trips, sum(total_amount::decimal(38, 6))::double as revenue,
    favg(fare_amount) as fare
from fact_trips
