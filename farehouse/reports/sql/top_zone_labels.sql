-- The fifteen busiest zone labels.
-- needs: named_zone_trips
select format('{} - {}', borough, zone_name) as zone, sum(trips)::bigint as trips
from named_zone_trips
group by zone
order by trips desc, zone
limit 15
