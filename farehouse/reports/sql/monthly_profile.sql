-- Each month's volume per day and its average trip.
-- needs: fact_trips
select
    source_month, count(*) as trips, count(distinct pickup_date) as days,
    round(trips / days) as trips_per_day,
    round(favg(fare_amount)::decimal(38, 10), 2)::double as avg_fare,
    round(favg(trip_distance)::decimal(38, 10), 2)::double as avg_miles,
    round(favg(trip_minutes)::decimal(38, 10), 1)::double as avg_minutes,
    round(mean(passenger_count)::decimal(38, 10), 2)::double as avg_passengers
from fact_trips
group by source_month
