-- Staged rows once per required column that they lack.
-- needs: stage_trips
select 'trip_id' as column_name, trip_id, source_month from stage_trips where trip_id is null
union all
select 'pickup_datetime', trip_id, source_month from stage_trips where pickup_datetime is null
union all
select 'pickup_zone_id', trip_id, source_month from stage_trips where pickup_zone_id is null
