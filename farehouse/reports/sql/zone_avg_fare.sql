-- The mean raw fare of every pickup zone.
select pu_location_id, favg(fare_amount) as avg_fare from yellow_trips group by all
