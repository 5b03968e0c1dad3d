-- Rows, rejections and the three main reasons for each month's file.
-- needs: judged_trips
select
    source_month, count(*) as raw_rows,
    count(if(reasons = '', 1, null)) as valid_rows,
    raw_rows - valid_rows as rejected_rows,
    round((100 * rejected_rows / raw_rows)::decimal(38, 10), 2)::double as rejected_pct,
    count(if(contains(reasons, 'fare'), fare_amount, null)) as non_positive_fare,
    count(if(contains(reasons, 'duration'), minutes, null)) as bad_duration,
    count(if(contains(reasons, 'distance'), trip_distance, null)) as bad_distance
from judged_trips
group by source_month
