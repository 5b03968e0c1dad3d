-- Trips, revenue and mean card tip ratio per day and pickup zone.
-- needs: fact_trips
select
    pickup_date, pickup_zone_id, count(*) as trips,
    sum(total_amount::decimal(38, 6))::double as revenue, favg(tip_pct) as avg_tip_pct
from fact_trips
group by all
