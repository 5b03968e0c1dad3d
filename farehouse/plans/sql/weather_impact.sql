-- The average hour with trips of each weather category.
-- needs: fact_trips, dim_weather
select
    weather_category, count(*) as hours_observed, round(mean(pickups)) as avg_trips_per_hour,
    round((100 * favg(tip_ratio))::decimal(38, 10), 2)::double as avg_tip_pct,
    round(favg(fare)::decimal(38, 10), 2)::double as avg_fare
from (
    select
        weather_category, count(*) as pickups, favg(tip_pct) as tip_ratio, favg(fare_amount) as fare
    from fact_trips join dim_weather on pickup_hour = weather_hour
    group by weather_hour, weather_category
)
group by all
