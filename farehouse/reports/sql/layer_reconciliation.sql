-- Every raw row as rejected, duplicate or kept.
-- needs: stage_trips
select
    source_month, count(*) as raw_rows, count(*) - count(kept) as rejected_rows,
    count(kept) - count(distinct kept) as duplicate_rows, count(distinct kept) as trips,
    count(distinct if(has_zone and on_calendar, null, kept)) as outside_demand_mart,
    count(distinct if(has_weather, null, kept)) as outside_weather_mart
from (
    select
        source_month, if(is_valid, trip_id, null) as kept,
        pickup_zone_id in (select location_id from taxi_zones) as has_zone,
        year(pickup_datetime) between 2019 and 2027 as on_calendar,
        date_trunc('hour', pickup_datetime) in (select obs_time from weather_hourly) as has_weather
    from stage_trips
)
group by source_month
