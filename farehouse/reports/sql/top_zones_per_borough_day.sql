-- Each borough's three busiest zones on each day, ties kept.
-- needs: fact_trips, dim_zone
select
    pickup_date, borough, zone_id, zone_name, count(*) as trips,
    rank() over (partition by pickup_date, borough order by count(*) desc)::int as rnk
from fact_trips join dim_zone on pickup_zone_id = zone_id
group by pickup_date, borough, zone_id, zone_name
qualify rnk <= 3
