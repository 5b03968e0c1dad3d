-- Trips per day in each hour before 4 am.
-- needs: hourly_rates
select hr, is_weekend, round(rate) as avg_trips_per_day from hourly_rates where hr < 4
