-- Every point of every dashboard panel.
-- needs: headline_kpis, hourly_profile, top_zone_labels, weather_impact, monthly_revenue
-- needs: data_quality
with panels (panel, label, label_order, names, figures) as (
    select 'kpis', 'all', 1, ['trips', 'revenue', 'fare'], [trips, revenue, fare] from headline_kpis
    union all select
        'hours', hour_of_day::varchar, dense_rank() over (order by hour_of_day),
        [day_type], [avg_trips_per_day]
    from hourly_profile
    union all select
        'zones', zone, row_number() over (order by trips desc, zone), ['trips'], [trips]
    from top_zone_labels
    union all select
        'weather', weather_category,
        row_number() over (order by avg_trips_per_hour desc, weather_category),
        ['avg_trips_per_hour', 'avg_tip_pct'], [avg_trips_per_hour, avg_tip_pct]
    from weather_impact
    union all select
        'revenue', source_month, row_number() over (order by source_month),
        ['revenue', 'revenue_3m_avg'], [revenue, revenue_3m_avg]
    from monthly_revenue
    union all select
        'quality', source_month, row_number() over (order by source_month),
        ['raw_rows', 'valid_rows', 'rejected_rows', 'rejected_pct', 'non_positive_fare',
            'bad_duration', 'bad_distance'],
        [raw_rows, valid_rows, rejected_rows, rejected_pct, non_positive_fare,
            bad_duration, bad_distance]
    from data_quality
)
select
    panel, label, unnest(names) as series, label_order::int as label_order,
    unnest(figures)::double as value
from panels
