-- The routes with at least one trip in 500.
-- needs: fact_trips
select pickup_zone_id, dropoff_zone_id, count(*) as est_trips
from fact_trips
group by all
having 500 * count(*) >= (select count(*) from fact_trips)
