import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from farehouse.llm.components import reduce_to_stars, find_component_roots
from farehouse.llm.queries import simhash_components
from farehouse.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    build_similarity_edges,
    find_near_duplicates,
)
from tests.builders import make_df, values
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    sorted_tuples,
    make_edge_case_docs_df,
    read_docs,
    generate_edge_case_texts,
    split_words,
)


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text: str | None, shingle_size: int = 3) -> int:
    words = split_words(text)
    starts = range(max(1, len(words) - shingle_size + 1)) if words else []
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(edges) -> dict[int, frozenset]:
    components = {}
    for edge in edges:
        merged = frozenset().union(*(components.get(node, {node}) for node in edge))
        components |= dict.fromkeys(merged, merged)
    return components


def group_by_hamming_distance(fingerprints, radius: int = 3) -> dict[int, frozenset]:
    pairs = ((a, b) for a in set(fingerprints) for b in set(fingerprints))
    return reference_components(
        (a, b) for a, b in pairs if a <= b and ((a ^ b) % 2**64).bit_count() <= radius
    )


def reference_simhash_rows(docs) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in docs]
    components = group_by_hamming_distance([bits for _, bits in fingerprints])
    rows = []
    for doc_id, bits in fingerprints:
        ids = [
            other_id
            for other_id, other_bits in fingerprints
            if other_bits in components[bits]
        ]
        rows.append(
            (
                doc_id,
                bits,
                min((n for n in ids if n is not None), default=None),
                len(ids),
            )
        )
    return rows


def test_simhash_components_matches_brute_force(spark, medium_dir):
    rows = reference_simhash_rows(read_docs(medium_dir))
    expected = [(doc_id, f"{bits:016x}", *rest) for doc_id, bits, *rest in rows]
    assert sorted_tuples(simhash_components(spark, medium_dir)) == sorted_tuples(
        expected
    )


def test_find_near_duplicates_matches_brute_force_on_edge_cases(spark):
    expected = [
        (doc_id, to_signed_int64(bits), *rest)
        for doc_id, bits, *rest in reference_simhash_rows(EDGE_CASE_DOCS)
    ]
    assert sorted_tuples(
        find_near_duplicates(make_edge_case_docs_df(spark))
    ) == sorted_tuples(expected)
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_drop_near_duplicates_keeps_one_doc_per_component_and_preserves_schema(spark):
    docs_df = make_edge_case_docs_df(spark)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(values(deduplicated_df, "doc_id")) == Counter(
        [1, 4, 5, 7, 8, 11, 12, 12, None, -(2**63)]
    )


@pytest.mark.parametrize("size", [1, 3, 5])
def test_fingerprint_matches_reference_on_edge_cases(spark, size):
    texts = generate_edge_case_texts(600)
    actual = values(
        make_df(spark, text=texts).select(fingerprint("text", size).alias("f")), "f"
    )
    assert actual == [
        to_signed_int64(reference_fingerprint(text, size)) for text in texts
    ]


@pytest.mark.parametrize(
    ("radius", "segments", "tile_size"),
    [(3, 1, 4), (3, 3, 2), (3, 8, 100), (0, 2, 9), (6, 2, 9)],
)
def test_tile_pruning_preserves_connected_components(
    spark, radius, segments, tile_size
):
    rng = random.Random(2)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints = [to_signed_int64(bits) for bits in fingerprints + list(range(256))]
    df = make_df(spark, fingerprint=fingerprints)
    edges = build_similarity_edges(
        df, radius, tile_size=tile_size, segments=segments
    ).collect()
    assert reference_components(
        [*edges, *zip(fingerprints, fingerprints)]
    ) == group_by_hamming_distance(fingerprints, radius)


def test_dense_cluster_does_not_produce_quadratic_edge_count(spark):
    edges_df = build_similarity_edges(spark.range(4096).toDF("fingerprint"))
    assert 4095 <= edges_df.count() <= 8 * 4096


def test_finds_component_roots_for_long_chain_and_star_graph(spark):
    rng = random.Random(4)
    chain = rng.sample(range(-150, 150), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, n) for n in range(1000, 1300)),
        (7000, 7000),
    ]
    nodes, neighbors = map(list, zip(*edges))
    expected = {
        n: min(component)
        for n, component in reference_components(edges).items()
        if n != min(component)
    }
    roots = find_component_roots(make_df(spark, node=nodes, other=neighbors)).collect()
    assert dict(roots) == expected and len(roots) == len(expected)
    assert dict(zip(*reduce_to_stars(np.array(nodes), np.array(neighbors)))) == expected
