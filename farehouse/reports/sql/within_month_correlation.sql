-- How weekday trips and temperature move together around their monthly means.
-- needs: daily_totals, dim_date, dim_weather
select
    round(nullif(corr(busier, warmer), 'nan')::decimal(38, 10), 2)::double as within_month_corr,
    count(*) as days
from (
    select
        trips - mean(trips) over (partition by source_month) as busier,
        favg(temperature_c) - favg(favg(temperature_c)) over (partition by source_month) as warmer
    from daily_totals
    join dim_date on pickup_date = date_id and not is_weekend
    join dim_weather on pickup_date = date(weather_hour)
    group by source_month, pickup_date, trips
)
