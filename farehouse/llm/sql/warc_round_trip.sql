with payloads as (
    select page_id, coalesce(html, '') as payload from pages
), judged as (
    select *, max(page_id) over (partition by payload) as response_id,
           strlen(payload) >= 1000 and page_id is distinct from response_id as is_revisit
    from payloads
)
select page_id,
       strlen(payload) as payload_bytes,
       sha1(payload) as payload_digest,
       case when is_revisit then 'revisit' else 'response' end as record_type,
       case when is_revisit then response_id end as refers_to
from judged
