-- The latest reading of each hour, with the first category that it meets.
select
    obs_time as weather_hour, temperature_c, precipitation_mm, snowfall_cm, wind_speed_kmh,
    -- The categories and their thresholds.
    case
        when snowfall_cm > 0 then 'Snow'
        when precipitation_mm >= 0.1 then 'Rain'
        when temperature_c >= 30 then 'Hot (30C+)'
        when temperature_c <= 0 then 'Freezing (0C-)'
        else 'Mild / dry'
    end as weather_category
from weather_hourly
qualify 1 = row_number() over (
    partition by obs_time
    order by loaded_at desc, temperature_c nulls last, precipitation_mm nulls last,
        snowfall_cm nulls last, wind_speed_kmh nulls last
)
