-- Payment codes that are not known.
select payment_type as payment_type_id, count(*) as records
from yellow_trips
where payment_type not between 0 and 6
group by all
