-- Monthly revenue, against the one and two months with trips before it.
-- needs: fact_trips
select
    source_month, trips, round(takings)::double as revenue,
    round(fare::decimal(38, 10), 2)::double as avg_fare,
    round((100 * (takings - recent[-2]) / recent[-2])::decimal(38, 10), 2)::double
        as revenue_mom_pct,
    round(list_avg(recent)::decimal(38, 6))::double as revenue_3m_avg
from (
    select
        source_month, count(*) as trips, favg(fare_amount) as fare,
        sum(total_amount::decimal(24, 6)) as takings,
        list(takings) over (order by source_month rows 2 preceding) as recent
    from fact_trips
    group by source_month
)
