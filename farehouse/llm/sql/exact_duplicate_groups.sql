select doc_id,
       max(doc_id) over same_text as keep_id,
       count(*) over same_text as group_size,
       row_number() over (same_text order by doc_id desc nulls last) = 1 as kept,
       sha256(coalesce(text, '')) as text_sha256
from documents
window same_text as (partition by coalesce(text, ''))
