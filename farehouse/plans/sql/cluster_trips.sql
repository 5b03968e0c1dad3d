-- Every raw trip with its pickup date.
select *, date(pickup_datetime) as pickup_date from yellow_trips
