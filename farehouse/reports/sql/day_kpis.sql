-- One day of the daily aggregate.
-- needs: daily_zone_kpis
select * from daily_zone_kpis where pickup_date = date '2024-01-15'
