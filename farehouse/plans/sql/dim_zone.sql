-- The zone lookup with missing text named.
select
    location_id as zone_id, ifnull(borough, 'Unknown') as borough,
    ifnull(zone, 'Unknown') as zone_name, ifnull(service_zone, 'Unknown') as service_zone
from taxi_zones
