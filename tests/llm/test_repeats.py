import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import samples
from tillmark.errors import ConfigurationError
from tillmark.llm import queries
from tillmark.llm.interval_tree import IntervalTree
from tillmark.llm.repeats import remove_repeats, repeat_groups
from tillmark.llm.suffix_array import compute_lcp_array, sort_suffixes

TEXTS = st.lists(
    st.text("ab\x00", min_size=1, max_size=14).map(str.encode), min_size=1, max_size=6
)


def removed_by_brute_force(texts: list[bytes], window: int) -> list[np.ndarray]:
    """Return a mask per text of bytes in previously seen windows. Texts must be in corpus order."""
    seen, masks = set(), []
    for text in texts:
        masks.append(np.zeros(len(text), bool))
        for start in range(len(text) - window + 1):
            if text[start : start + window] in seen:
                masks[-1][start : start + window] = True
            seen.add(text[start : start + window])
    return masks


def kept_by_brute_force(rows: list[tuple], window: int) -> Counter:
    distinct_rows = sorted({*rows}, key=lambda row: (row[0] is None, row[0] or 0))
    texts = [(text or "").encode() for _, text in distinct_rows]
    masks = removed_by_brute_force(texts, window)
    deduped = [
        np.frombuffer(text, np.uint8)[~mask].tobytes()
        for text, mask in zip(texts, masks)
    ]
    return Counter((row[0], dict(zip(distinct_rows, deduped))[row]) for row in rows)


def maximal_repeats_by_brute_force(
    texts: list[bytes], min_length: int
) -> dict[bytes, set]:
    occurrences = defaultdict(set)
    for text_index, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                occurrences[text[start:end]].add((text_index, start))

    def is_diverse(positions: set, shift: int) -> bool:
        adjacent = ((t, s + shift) for t, s in positions)
        return (
            len(
                {texts[t][s] if 0 <= s < len(texts[t]) else -t - 1 for t, s in adjacent}
            )
            > 1
        )

    return {
        s: pos
        for s, pos in occurrences.items()
        if is_diverse(pos, -1) and is_diverse(pos, len(s))
    }


@given(st.lists(st.integers(0, 2), min_size=1, max_size=200))
@settings(deadline=None, database=None)
def test_suffix_and_lcp_arrays_match_naive_sort(symbols):
    order = sort_suffixes(np.array(symbols))
    assert order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    lcp = [
        len(os.path.commonprefix([symbols[a:], symbols[b:]]))
        for a, b in pairwise(order)
    ]
    assert compute_lcp_array(np.array(symbols), order).tolist() == [0, *lcp]


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None, database=None, max_examples=300)
def test_interval_tree_finds_all_maximal_repeats_and_occurrences(texts, min_length):
    tree = IntervalTree(pa.array(texts), min_length)
    actual = {}
    for length, start, end in tree.maximal_repeats():
        text_ids, offsets = tree.occurrences(start, end)
        actual[texts[text_ids[0]][offsets[0] :][:length]] = set(
            zip(text_ids.tolist(), offsets.tolist())
        )
    assert actual == maximal_repeats_by_brute_force(texts, min_length)


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None, database=None, max_examples=300)
def test_later_occurrences_cover_duplicate_windows(texts, window):
    masks = [np.zeros(len(text), bool) for text in texts]
    spans = IntervalTree(pa.array(texts), window).later_occurrences(
        100 * np.arange(len(texts))
    )
    for text_index, offset, length in zip(*spans):
        masks[text_index][offset : offset + length] = True
    assert all(map(np.array_equal, masks, removed_by_brute_force(texts, window)))


def test_repeat_removal_query_matches_brute_force(spark, small_data, corpus):
    texts = [text.encode() for _, text in sorted(corpus)]
    expected = Counter()
    for (doc_id, _), text, mask in zip(
        sorted(corpus), texts, removed_by_brute_force(texts, 100)
    ):
        digest = hashlib.sha256(np.frombuffer(text, np.uint8)[~mask]).hexdigest()
        num_spans = np.count_nonzero(np.diff(mask.astype(int), prepend=0) == 1)
        expected[doc_id, len(text), mask.sum(), num_spans, digest] += 1
    assert samples.row_multiset(queries.repeat_removal(spark, small_data)) == expected


def test_remove_repeats_handles_edge_case_rows(spark):
    rows = samples.edge_case_rows()
    result_df = remove_repeats(samples.documents(spark, rows))
    assert samples.row_multiset(result_df, "doc_id", "kept") == kept_by_brute_force(
        rows, 100
    )


def test_salting_frequent_passages_finds_all_repeats(spark):
    rng = random.Random(5)
    passage = samples.generate_text(4, 30)
    rows = [
        (
            n,
            samples.generate_text(rng.randrange(40), 3)
            + passage[rng.randrange(30) :]
            + str(n % 7),
        )
        for n in range(300)
    ]
    result_df = remove_repeats(
        samples.documents(spark, rows), min_length=20, shard_bytes=4096
    )
    assert samples.row_multiset(result_df, "doc_id", "kept") == kept_by_brute_force(
        rows, 20
    )


def test_repeat_groups_match_maximal_repeats_for_overlapping_passages(spark):
    rng = random.Random(6)
    passage = samples.generate_text(6, 40)
    starts = [rng.randrange(150) for _ in range(14)]
    texts = [
        f"{n}{passage[start : start + rng.randrange(30, 140)]}"
        for n, start in enumerate(starts)
    ]
    texts += [texts[3], "ab" * 20, passage]
    expected = Counter(
        (hashlib.sha256(repeat).hexdigest(), len(repeat), *position)
        for repeat, positions in maximal_repeats_by_brute_force(
            [*map(str.encode, texts)], 20
        ).items()
        for position in positions
    )
    assert (
        samples.row_multiset(
            repeat_groups(samples.documents(spark, enumerate(texts)), 20)
        )
        == expected
    )


def test_split_repeat_groups_cover_every_repeated_byte(spark):
    long_text = samples.generate_text(7, 120)
    frequent_text = samples.generate_text(8, 12)
    texts = [
        text.encode()
        for text in (
            long_text,
            f"x{long_text}",
            *(f"{n}{frequent_text}" for n in range(90)),
        )
    ]
    documents = samples.documents(spark, enumerate(map(bytes.decode, texts)))
    masks = [np.zeros(len(text), bool) for text in texts]
    seen = set()
    for digest, length, doc_id, start in sorted(
        repeat_groups(documents, 20, 4096).collect()
    ):
        assert hashlib.sha256(texts[doc_id][start:][:length]).hexdigest() == digest
        masks[doc_id][start : start + length] |= digest in seen
        seen.add(digest)
    assert all(map(np.array_equal, masks, removed_by_brute_force(texts, 20)))


@pytest.mark.parametrize("operator", [remove_repeats, repeat_groups])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(samples.documents(spark, [])).isEmpty()


def test_rejects_shard_size_too_small_for_window(spark):
    with pytest.raises(ConfigurationError):
        remove_repeats(samples.documents(spark, []), min_length=100, shard_bytes=200)
