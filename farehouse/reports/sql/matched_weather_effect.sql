-- Each year's trips under each category against comparable mild hours.
-- needs: observed_hours
select
    year(weather_hour)::int as year, weather_category, count(*) as hours,
    sum(trips)::bigint as trips, fsum(usual) as expected_trips,
    sum(trips) / nullif(fsum(usual), 0) as demand_ratio
from observed_hours
join (
    select month, hr, is_weekend, mean(trips) as usual
    from observed_hours
    where weather_category = 'Mild / dry'
    group by all
) using (month, hr, is_weekend)
where weather_category <> 'Mild / dry'
group by all
