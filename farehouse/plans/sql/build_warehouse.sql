-- The size of every model.
-- needs: stage_trips, dim_date, dim_payment, dim_zone, dim_weather, fact_trips
-- needs: hourly_zone_demand, weather_impact, monthly_revenue, data_quality
select 'stg_yellow_trips' as model, 'staging' as layer, count(*) as row_count from stage_trips
union all select 'stg_zones', 'staging', count(*) from dim_zone
union all select 'stg_weather', 'staging', count(*) from dim_weather
union all select 'dim_date', 'marts', count(*) from dim_date
union all select 'dim_payment', 'marts', count(*) from dim_payment
union all select 'dim_zone', 'marts', count(*) from dim_zone
union all select 'dim_weather', 'marts', count(*) from dim_weather
union all select 'fact_trips', 'marts', count(*) from fact_trips
union all select 'mart_hourly_zone_demand', 'marts', count(*) from hourly_zone_demand
union all select 'mart_weather_impact', 'marts', count(*) from weather_impact
union all select 'mart_monthly_revenue', 'marts', count(*) from monthly_revenue
union all select 'mart_data_quality', 'marts', count(*) from data_quality
