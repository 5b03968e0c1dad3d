-- The ten zones with most rows in one month's file.
select pu_location_id, count(*) as trips
from yellow_trips
where source_month = '2024-01'
group by all
order by trips desc, pu_location_id nulls last
limit 10
