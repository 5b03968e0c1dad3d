-- The ten zones that gained most trips per day from February to March 2024.
-- needs: daily_zone_kpis, dim_zone
select
    zone_id, borough, zone_name, round(feb) as feb_per_day, round(mar) as mar_per_day,
    round((mar - feb)::decimal(38, 9))::double as added
from (
    select
        pickup_zone_id as zone_id,
        mean(if(month(pickup_date) = 2, trips, null)) as feb,
        mean(if(month(pickup_date) = 3, trips, null)) as mar
    from daily_zone_kpis
    where pickup_date between date '2024-02-01' and date '2024-03-31'
    group by pickup_zone_id
)
join dim_zone using (zone_id)
order by (mar - feb)::decimal(38, 9) desc nulls last, zone_id
limit 10
