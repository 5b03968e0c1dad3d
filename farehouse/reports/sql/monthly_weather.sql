-- Temperature, precipitation and snowfall of each month.
-- needs: dim_weather
select
    strftime(weather_hour, '%Y-%m') as month,
    round(favg(temperature_c)::decimal(38, 10), 1)::double as avg_temp_c,
    round(sum(precipitation_mm::decimal(38, 6)))::double as total_rain_mm,
    round(sum(snowfall_cm::decimal(38, 6)))::double as total_snow_cm
from dim_weather
group by all
