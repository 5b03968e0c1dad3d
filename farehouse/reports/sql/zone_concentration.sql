-- The share of trips that start in the five busiest zones.
-- needs: top_zones, named_zone_trips
select
    (select ifnull(sum(trips), 0)::bigint from top_zones) as top_trips,
    (select ifnull(sum(trips), 0)::bigint from named_zone_trips) as all_trips,
    100 * (select sum(trips) from top_zones) / (select sum(trips) from named_zone_trips)
        as top_share_pct
