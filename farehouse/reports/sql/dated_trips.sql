-- The trips within the calendar, with their hour of day and calendar columns.
-- needs: fact_trips, dim_date
select fact_trips.*, hour(pickup_datetime)::int as hr, is_weekend, iso_day_of_week, day_name
from fact_trips join dim_date on pickup_date = date_id
