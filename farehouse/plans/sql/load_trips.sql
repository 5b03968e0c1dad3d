-- The raw trips once each month's last accepted file has replaced it.
-- needs: accepted_trip_files, conformed_file_rows
select * exclude (loaded_at)
from yellow_trips
where source_month not in (select file_month from accepted_trip_files)
union all
select * exclude (file_id)
from conformed_file_rows
where file_id in (select file_id from accepted_trip_files where is_last)
