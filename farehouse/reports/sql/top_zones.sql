-- The five busiest pickup zones.
-- needs: named_zone_trips
select * from named_zone_trips order by trips desc, borough, zone_name limit 5
