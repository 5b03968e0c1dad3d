-- Trip keys that occur more than once.
-- needs: stage_trips
select
    trip_id, count(*) as copies, count_if(is_valid)::bigint as valid_copies,
    count(distinct source_month) as source_months
from stage_trips
group by trip_id
having copies > 1
