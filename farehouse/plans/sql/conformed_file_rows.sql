-- The rows of all accepted trip files under the raw schema.
-- NaN is found as text, because DuckDB skips isnan where Parquet's minimum and maximum are finite.
-- needs: accepted_trip_files
select
    file_id, vendorid as vendor_id,
    tpep_pickup_datetime as pickup_datetime, tpep_dropoff_datetime as dropoff_datetime,
    try_cast(round_even(try_cast(passenger_count as double), 0) as int) as passenger_count,
    nullif(trip_distance::varchar, 'nan')::double as trip_distance,
    try_cast(round_even(ratecodeid, 0) as int) as rate_code_id,
    nullif(store_and_fwd_flag, '') as store_and_fwd_flag,
    pulocationid as pu_location_id, dolocationid as do_location_id, payment_type,
    nullif(fare_amount::varchar, 'nan')::double as fare_amount,
    nullif(extra::varchar, 'nan')::double as extra,
    nullif(mta_tax::varchar, 'nan')::double as mta_tax,
    nullif(tip_amount::varchar, 'nan')::double as tip_amount,
    nullif(tolls_amount::varchar, 'nan')::double as tolls_amount,
    nullif(improvement_surcharge::varchar, 'nan')::double as improvement_surcharge,
    nullif(total_amount::varchar, 'nan')::double as total_amount,
    nullif(congestion_surcharge::varchar, 'nan')::double as congestion_surcharge,
    nullif(airport_fee::varchar, 'nan')::double as airport_fee,
    file_month as source_month
from trip_file_rows join accepted_trip_files using (file_id)
