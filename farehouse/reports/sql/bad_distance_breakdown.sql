-- Each kind of bad distance per month.
select
    source_month,
    count(if(trip_distance < 0, 1, null)) as negative,
    count(if(trip_distance = 0, 1, null)) as zero_miles,
    count(if(trip_distance > 0 and trip_distance < 0.1, 1, null)) as under_0_1_miles,
    count(if(trip_distance > 200, 1, null)) as over_200_miles
from yellow_trips
group by source_month
