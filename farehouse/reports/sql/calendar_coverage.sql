-- Every calendar day with its number of trips.
-- needs: dim_date, fact_trips
select dim_date.*, (select count(*) from fact_trips where pickup_date = date_id) as trips
from dim_date
