-- Fares of paid zero-mile rows against valid revenue.
-- needs: headline_kpis
select
    count(*) as paid_zero_mile_rows,
    ifnull(sum(fare_amount::decimal(38, 6)), 0)::double as lost_fares,
    (select ifnull(revenue, 0) from headline_kpis) as valid_revenue,
    100 * lost_fares / (select revenue from headline_kpis) as lost_pct
from yellow_trips
where trip_distance = 0 and fare_amount > 0
