import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import samples
from tillmark.llm import queries
from tillmark.llm.decontamination import drop_contaminated, find_overlap
from tillmark.llm.fm_index import FmIndex


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def overlap_by_brute_force(
    rows: list[tuple], items: list[tuple], ngram_size: int = 10
) -> Counter:
    ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(1, len(words) - ngram_size + 1) if words else 0):
            ids_by_ngram[words[start : start + ngram_size]].add(
                "" if item_id is None else str(item_id)
            )
    result = Counter()
    for doc_id, text in rows:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in {*map(len, ids_by_ngram)}:
            for start in range(len(words) - size + 1):
                if item_ids := ids_by_ngram.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        result[doc_id, len(words), len(hit_positions), tuple(sorted(matched_ids))] += 1
    return result


def benchmark(spark, items):
    return samples.documents(spark, items).withColumnRenamed("doc_id", "item_id")


@given(
    st.lists(st.integers(1, 5), min_size=1, max_size=200),
    st.lists(st.integers(0, 9), min_size=1, max_size=3),
    st.integers(1, 20),
)
@settings(deadline=None, database=None, max_examples=300)
def test_fm_index_locates_all_occurrences(text, phrase, sample_rate):
    index = FmIndex(np.array(text), sample_rate)
    (first,), (count,) = index.search(
        np.array(phrase), np.array([0]), np.array([len(phrase)])
    )
    expected = [
        pos for pos in range(len(text)) if text[pos : pos + len(phrase)] == phrase
    ]
    assert sorted(index.locate(first + np.arange(count))) == expected


def test_benchmark_overlap_matches_brute_force(spark, small_data, corpus):
    items = queries.read_table(spark, small_data, "benchmark").collect()
    expected = Counter(
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in overlap_by_brute_force(corpus, items)
    )
    assert any(row[-1] for row in expected)
    assert (
        samples.row_multiset(queries.benchmark_overlap(spark, small_data)) == expected
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_words": 500, "block_bytes": 4000}])
def test_edge_cases_match_brute_force_across_shard_and_block_sizes(spark, sizes):
    rows = samples.edge_case_rows()
    items = [
        (10, samples.generate_text(1, 60)[40:200].upper()),
        (9, samples.generate_text(1, 25)),
        (9, "ONE!"),
        (None, "漢字, 😀"),
        (11, samples.generate_text(3, 1500)),
        (12, None),
        (13, "..."),
        (14, "one " + samples.generate_text(3, 2)),
    ]
    overlaps = find_overlap(
        samples.documents(spark, rows), benchmark(spark, items), **sizes
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids)) for row in overlaps
    )
    assert actual == overlap_by_brute_force(rows, items)


def test_overlapping_and_adjacent_hits_merge_into_one_span(spark):
    rows = [(1, "é: A b, c d; e f. Stay! b c"), (2, "a c b")]
    benchmark_df = benchmark(spark, [(1, "a b c d"), (2, "e f")])
    docs_df = samples.documents(spark, rows)
    overlap = (
        find_overlap(docs_df, benchmark_df, window_words=2).filter("doc_id = 1").first()
    )
    assert [tuple(span) for span in overlap.spans] == [(4, 17), (25, 28)]
    assert overlap.kept_text == "é: . Stay! "
    clean_df = drop_contaminated(docs_df, benchmark_df, window_words=2)
    assert samples.row_multiset(clean_df) == samples.row_multiset(
        docs_df.filter("doc_id = 2")
    )


def test_empty_tables(spark):
    rows, no_rows = [(1, "a b")], []
    assert find_overlap(
        samples.documents(spark, no_rows), benchmark(spark, rows)
    ).isEmpty()
    overlap_df = find_overlap(samples.documents(spark, rows), benchmark(spark, no_rows))
    assert samples.row_multiset(overlap_df, "n_words", "n_hit", "kept_text") == {
        (2, 0, "a b"): 1
    }
