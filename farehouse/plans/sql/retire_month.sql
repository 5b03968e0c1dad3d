-- The months left in the raw table without January 2024.
select
    source_month, count(*) as raw_rows,
    min(pickup_datetime) as first_pickup, max(pickup_datetime) as last_pickup
from yellow_trips
where source_month <> '2024-01'
group by all
