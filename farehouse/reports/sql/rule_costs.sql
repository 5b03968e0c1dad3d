-- The rows that break each rule, and the trips that the fact would gain without it.
-- needs: judged_trips
with trips as (
    select total_amount, list(reasons) as findings
    from judged_trips
    group by
        vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id,
        fare_amount, total_amount, trip_distance
), lost as (
    select total_amount, unnest(list_distinct(findings)) as reasons
    from trips
    where not list_contains(findings, '')
)
select
    rule,
    (select count(*) from judged_trips where list_contains(string_split(reasons, ','), rule))
        as breaking_rows,
    (select count(*) from lost where reasons = rule) as lost_trips,
    (select ifnull(sum(total_amount::decimal(38, 6)), 0)::double from lost where reasons = rule)
        as lost_revenue
from unnest(
    ['fare', 'total', 'distance', 'duration', 'tip', 'month', 'pickup_zone', 'dropoff_zone']
) as rules(rule)
