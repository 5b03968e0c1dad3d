with vectors as (
    select vec_id, [floor(256 * x::double) for x in embedding] as vector
    from embeddings
    where len([x for x in embedding if isfinite(x)]) = len(embedding)
), scores as (
    select asked.vec_id as query_id, other.vec_id,
           list_dot_product(asked.vector, other.vector)::bigint as score
    from vectors asked join vectors other on asked.vec_id <> other.vec_id
    where asked.vec_id % 50 = 0
)
select query_id,
       (row_number() over (partition by query_id order by score desc, vec_id))::int as rank,
       vec_id, score
from scores
qualify rank <= 5
