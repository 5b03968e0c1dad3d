-- The hourly profile with one column per day type.
-- needs: hourly_rates
select
    hr as hour_of_day,
    max(if(is_weekend, null, rate)) as weekday, max(if(is_weekend, rate, null)) as weekend
from hourly_rates
group by hr
