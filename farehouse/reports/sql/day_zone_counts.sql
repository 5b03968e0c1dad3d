-- One day's trips per pickup zone.
-- needs: day_kpis
select pickup_date, pickup_zone_id, trips from day_kpis
