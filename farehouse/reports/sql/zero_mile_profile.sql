-- Fares and durations of the rows recorded with no distance.
-- needs: judged_trips
select
    count(*) as zero_mile_trips, count(paid) as with_positive_fare,
    round(favg(paid)::decimal(38, 10), 2)::double as avg_fare_when_positive,
    round(favg(minutes)::decimal(38, 10), 1)::double as avg_minutes
from (select *, if(fare_amount > 0, fare_amount, null) as paid from judged_trips)
where trip_distance = 0
