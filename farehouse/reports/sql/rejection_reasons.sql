-- Rejected rows by month and combination of broken rules.
-- needs: judged_trips
select source_month, reasons, count(*) as rejected_rows
from judged_trips
where reasons <> ''
group by all
