import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm import samples
from tillmark.llm import queries, simhash
from tillmark.llm.components import connected_components
from tillmark.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    near_duplicate_classes,
)


def fingerprint_by_brute_force(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def classes_by_brute_force(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return components


def result_by_brute_force(rows: list[tuple]) -> Counter:
    doc_fingerprints = [
        (doc_id, fingerprint_by_brute_force(text)) for doc_id, text in rows
    ]
    fingerprints = {fp for _, fp in doc_fingerprints}
    edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= 2
    ]
    components = classes_by_brute_force(fingerprints, edges)

    def get_class_id(fp: int) -> int | None:
        return min(
            (i for i, v in doc_fingerprints if v in components[fp] and i is not None),
            default=None,
        )

    return Counter(
        (doc_id, f"{fp:016x}", get_class_id(fp)) for doc_id, fp in doc_fingerprints
    )


def test_near_duplicates_query_matches_brute_force(spark, small_data, corpus):
    assert samples.row_multiset(
        queries.near_duplicates(spark, small_data)
    ) == result_by_brute_force(corpus)


def test_fingerprint_accumulates_bit_counts_across_shingle_batches(spark, monkeypatch):
    monkeypatch.setattr(simhash, "_SHINGLES_AT_ONCE", 37)
    texts = [text or "" for _, text in samples.edge_case_rows()]
    documents = samples.documents(spark, enumerate(texts))
    actual = documents.select("doc_id", simhash.fingerprint(documents.text)).collect()
    expected = [fingerprint_by_brute_force(text) for text in texts]
    assert [fp % 2**64 for _, fp in sorted(actual)] == expected


def test_clusters_and_drops_near_duplicates_among_edge_case_rows(spark):
    original = samples.generate_text(7, 900)
    rows = samples.edge_case_rows() + [
        (100 + n, f"{original} {samples.generate_text(n, n)}") for n in range(12)
    ]
    documents = samples.documents(spark, rows)
    expected = result_by_brute_force(rows)
    actual = near_duplicate_classes(documents).collect()
    assert (
        Counter((i, f"{fp % 2**64:016x}", class_id) for i, fp, class_id in actual)
        == expected
    )
    assert len({fp for _, fp, class_id in expected if class_id == 100}) > 2

    deduped_df = drop_near_duplicates(documents)
    assert deduped_df.columns == documents.columns
    assert samples.row_multiset(deduped_df, "doc_id") == Counter(
        {(class_id,) for _, _, class_id in expected}
    )


@pytest.mark.parametrize("distance", [0, 2, 3])
def test_blocking_finds_all_pairs_within_hamming_distance_in_dense_cluster(
    spark, distance
):
    rng = np.random.default_rng(3)
    varying_bits = np.array([0, 1, 2, 3, 5, 7, 11, 12, 13, 17, 19, 20, 40, 63])
    fingerprints = np.unique(
        (rng.integers(2, size=(900, 14)) << varying_bits).sum(axis=1)
    ).tolist()
    result_df = find_near_duplicate_pairs(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints * 2})), distance
    )
    pairs = combinations(fingerprints, 2)
    expected = [(b, a) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance]
    assert samples.row_multiset(result_df) == Counter(expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in range(100, 200) if leaf != 150),
    ]
    edges += [rng.sample(range(300, 400), 2) for _ in range(60)]
    table = pa.table({"node": [*map(max, edges)], "smaller": [*map(min, edges)]})
    components = classes_by_brute_force(
        {node for edge in edges for node in edge}, edges
    )
    expected = Counter(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    assert (
        samples.row_multiset(connected_components(spark.createDataFrame(table)))
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_classes(samples.documents(spark, [])).isEmpty()
