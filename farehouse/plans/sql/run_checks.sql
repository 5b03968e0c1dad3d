-- The failures of every data check.
-- needs: stage_trips, dim_date, dim_payment, dim_zone, dim_weather, fact_trips, weather_impact
-- needs: check_accepted_values, check_relationships
with columns_checked (model, column_name, is_key, content) as (
    select 'stg_zones', 'zone_id', true, list(zone_id::varchar) from dim_zone
    union all select 'stg_weather', 'weather_hour', true, list(weather_hour::varchar)
        from dim_weather
    union all select 'fact_trips', 'trip_id', true, list(trip_id) from fact_trips
    union all select 'dim_zone', 'zone_id', true, list(zone_id::varchar) from dim_zone
    union all select 'dim_date', 'date_id', true, list(date_id::varchar) from dim_date
    union all select 'dim_payment', 'payment_type_id', true, list(payment_type_id::varchar)
        from dim_payment
    union all select 'dim_weather', 'weather_hour', true, list(weather_hour::varchar)
        from dim_weather
    union all select 'mart_weather_impact', 'weather_category', true, list(weather_category)
        from weather_impact
    union all select 'stg_yellow_trips', 'trip_id', false, list(trip_id) from stage_trips
    union all select 'stg_yellow_trips', 'pickup_datetime', false, list(pickup_datetime::varchar)
        from stage_trips
    union all select 'fact_trips', 'pickup_zone_id', false, list(pickup_zone_id::varchar)
        from fact_trips
),
results (model, check_name, column_name, failures) as (
    select model, 'not_null', column_name, len(content) - list_count(content) from columns_checked
    union all select
        model, 'unique', column_name,
        len([copies for copies in map_values(list_histogram(content)) if copies > 1])
    from columns_checked where is_key
    union all select 'stg_yellow_trips', 'accepted_values', 'payment_type_id', count(*)
        from check_accepted_values
    union all select 'fact_trips', 'relationships', column_name, count(trip_id)
        from unnest(['pickup_zone_id', 'dropoff_zone_id', 'payment_type_id', 'pickup_date'])
            as foreign_keys (column_name)
        left join check_relationships using (column_name)
        group by column_name
    union all select 'fact_trips', 'dropoff_after_pickup', 'dropoff_datetime', count(*)
        from fact_trips where not dropoff_datetime > pickup_datetime
    union all select 'fact_trips', 'positive_fares', 'fare_amount', count(*)
        from fact_trips where least(fare_amount, total_amount) <= 0
    union all select 'fact_trips', 'tip_outliers', 'tip_pct', count(*)
        from fact_trips where tip_pct > 2
)
select * replace (ifnull(failures, 0) as failures), ifnull(failures, 0) = 0 as passed from results
