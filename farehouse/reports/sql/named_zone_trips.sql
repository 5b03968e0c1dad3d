-- Trips within the calendar per borough and zone name.
-- needs: dated_trips, dim_zone
select borough, zone_name, count(*) as trips
from dated_trips join dim_zone on pickup_zone_id = zone_id
group by all
