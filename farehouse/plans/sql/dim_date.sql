-- Every day from 2019 to 2027.
select
    date_id, year(date_id)::int as year, quarter(date_id)::int as quarter,
    month(date_id)::int as month, strftime(date_id, '%b') as month_name, day(date_id)::int as day,
    isodow(date_id)::int as iso_day_of_week, strftime(date_id, '%a') as day_name,
    isodow(date_id) > 5 as is_weekend
from (
    select range::date as date_id from range(date '2019-01-01', date '2028-01-01', interval 1 day)
)
