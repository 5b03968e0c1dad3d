-- The two busiest hours of each day type.
-- needs: hourly_rates
select
    is_weekend, hr, round(rate) as avg_trips_per_day,
    row_number() over (partition by is_weekend order by rate desc, hr)::int as rn
from hourly_rates
qualify rn <= 2
