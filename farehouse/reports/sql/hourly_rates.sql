-- The mean of each hour's daily counts, per day type.
-- needs: dated_trips
select hr, is_weekend, mean(trips) as rate
from (select hr, is_weekend, pickup_date, count(*) as trips from dated_trips group by all)
group by all
