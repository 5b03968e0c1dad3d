-- The trip files with a well-formed month, numbered in order of arrival.
select
    file_id, file_month, row_number() over (order by landed_at, file_id) as arrival,
    1 = row_number() over (partition by file_month order by landed_at desc, file_id desc) as is_last
from trip_files
where regexp_full_match(file_month, '[0-9]{4}-(0[1-9]|1[0-2])')
