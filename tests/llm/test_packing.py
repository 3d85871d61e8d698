import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import samples
from tillmark.llm import packing, queries, tiers, tokenizing
from tillmark.llm.arrays import byte_lengths
from tillmark.llm.corpus import vocabulary_file
from tillmark.llm.packing import assemble_sequences, pack_documents
from tillmark.session import create_isolated_session

FRAGMENTS = [
    *"aZ.,'s9 \t\n\x00\x1c\x85\xa0\u0301\u2028éÉİΣß漢😀",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return vocabulary_file(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def sequence_lengths(pieces) -> dict[tuple[int, int], int]:
    """Assert that pieces are contiguous and return the length of each (sequence_id, tier)."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == lengths[piece.sequence_id, piece.tier] and piece.length > 0
        )
        lengths[piece.sequence_id, piece.tier] += piece.length
    assert len({sequence_id for sequence_id, _ in lengths}) == len(lengths)
    assert all(length <= tier for (_, tier), length in lengths.items())
    return lengths


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHED_WORDS", 200)
    tokenizer_json = vocabulary_file(name).read_text(encoding="utf-8")
    encoder = tokenizing.Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
        )
    )
    @settings(deadline=None, database=None, max_examples=200)
    def assert_same_token_ids(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_same_token_ids()


def test_encoder_memory_is_bounded_for_long_words(tokenizer_file, ids_of, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHED_BYTES", 2**17)
    encoder = tokenizing.Encoder(tokenizer_file.read_text(encoding="utf-8"))
    texts = [
        f"the {samples.generate_text(seed, 1000).replace(' ', '')} end"
        for seed in range(100)
    ]
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for text in texts:
            assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)[:-1]
        used_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - baseline_bytes
        )
    finally:
        tracemalloc.stop()
    assert used_bytes < 3 * tokenizing.CACHED_BYTES


def test_cache_eviction_retains_frequent_words(tokenizer_file, ids_of, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHED_BYTES", 2**12)
    monkeypatch.setattr(tokenizing, "CHUNK_BYTES", 2**10)
    encoder = tokenizing.Encoder(tokenizer_file.read_text(encoding="utf-8"))
    cache_misses = []
    encode_word = encoder._encode_word
    encoder._encode_word = lambda word: cache_misses.append(word) or encode_word(word)
    texts = [f"frequent {samples.generate_text(seed, 50)}" for seed in range(60)]
    texts[30] = texts[59] = "frequent rare"
    ids, offsets = encoder.encode(pa.array(texts))
    assert [[*token_ids, 2] for token_ids in np.split(ids, offsets[1:-1])] == [
        *map(ids_of, texts)
    ]
    assert (cache_misses.count(b"frequent"), cache_misses.count(b"rare")) == (1, 2)


def test_gaps_in_longer_tiers_are_filled_from_shorter_tiers():
    packed = tiers.pack([27, 3, 2, 7, 4, 1], (4, 8, 16))
    assert [
        (s.tier, [(p.document, p.start, p.length) for p in s.pieces]) for s in packed
    ] == [
        (16, [(0, 0, 16)]),
        (16, [(0, 16, 11), (4, 0, 4), (5, 0, 1)]),
        (8, [(3, 0, 7), (2, 0, 1)]),
        (4, [(1, 0, 3), (2, 1, 1)]),
    ]


def test_steps_use_one_tier_and_balance_load_across_devices():
    lengths = np.random.default_rng(4).lognormal(6.3, 1, 8000).astype(int) + 1
    tier_sizes, num_devices = (1024, 2048, 4096), 8
    costs = defaultdict(Counter)
    tokens = defaultdict(Counter)
    tier_by_step = {}
    sequences = tiers.pack(lengths.tolist(), tier_sizes)
    for step, device, sequence in tiers.balance_across_devices(
        sequences, tier_sizes, num_devices
    ):
        assert tier_by_step.setdefault(step, sequence.tier) == sequence.tier
        costs[step][device] += sequence.attention_cost()
        tokens[step][device] += sequence.tier
    assert set(tier_by_step.values()) == set(tier_sizes)
    full_steps = [
        step for step in tokens if [*tokens[step].values()] == [4096] * num_devices
    ]
    assert len(full_steps) >= len(tokens) - len(tier_sizes)
    synchronized_cost = sum(
        num_devices * max(costs[step].values()) for step in full_steps
    )
    assert sum(costs[step].total() for step in full_steps) > 0.99 * synchronized_cost


def test_packs_each_token_once_and_fills_sequences(spark, small_data, corpus, ids_of):
    pieces = queries.packed_sequences(spark, small_data).orderBy("start").collect()
    tokens_by_doc = {doc_id: ids_of(text) for doc_id, text in corpus}
    packed_counts = Counter()
    for piece in pieces:
        token_ids = np.array(tokens_by_doc[piece.doc_id], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(token_ids[piece.start :][: piece.length])
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert (
        sum(length < tier for (_, tier), length in sequence_lengths(pieces).items())
        <= 1
    )


def test_edge_case_rows_round_trip_across_multiple_pools(spark, tokenizer_file, ids_of):
    rows = samples.edge_case_rows() + [(20, samples.generate_text(8, 100))] * 100
    docs_df = samples.documents(spark, rows)
    options = {"end_id": 2, "tiers": (64, 256), "pool_bytes": 10_000}
    pieces = pack_documents(docs_df, tokenizer_file, **options).collect()
    sequence_lengths(pieces)
    assert Counter(
        (piece.doc_id, *token)
        for piece in pieces
        for token in enumerate(
            np.frombuffer(piece.token_ids, "<u4").tolist(), piece.start
        )
    ) == Counter(
        (doc_id, *token) for doc_id, text in rows for token in enumerate(ids_of(text))
    )
    repacked_df = pack_documents(docs_df.repartition(5), tokenizer_file, **options)
    assert samples.row_multiset(repacked_df) == Counter(map(tuple, pieces))


def test_task_processes_one_pool_at_a_time(spark, tokenizer_file, monkeypatch):
    pool_bytes = 20_000
    row_count, oversized_count = (spark.sparkContext.accumulator(0) for _ in range(2))

    def byte_lengths_spy(texts):
        row_count.add(len(texts))
        oversized_count.add(int(texts.get_total_buffer_size() > 2 * pool_bytes))
        return byte_lengths(texts)

    monkeypatch.setattr(packing, "byte_lengths", byte_lengths_spy)
    rows = [
        (i, samples.generate_text(i, 100))
        for i in range(200 * spark.sparkContext.defaultParallelism)
    ]
    docs_df = samples.documents(spark, rows)
    pieces_df = pack_documents(docs_df, tokenizer_file, 2, pool_bytes=pool_bytes)
    assert pieces_df.filter("start = 0").count() == len(rows)
    assert (row_count.value, oversized_count.value) == (len(rows), 0)


def test_packing_is_independent_of_arrow_batch_size(spark, tokenizer_file):
    rows = [(i, samples.generate_text(i, 100)) for i in [*range(300), *[7] * 100]]

    def pack_rows(session, rows):
        docs_df = samples.documents(session, rows)
        return samples.row_multiset(
            pack_documents(docs_df, tokenizer_file, 2, pool_bytes=10_000)
        )

    small_batch_session = create_isolated_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    )
    assert pack_rows(small_batch_session, reversed(rows)) == pack_rows(spark, rows)


def test_sequences_contain_ordered_pieces_followed_by_padding(spark, tokenizer_file):
    docs_df = samples.documents(spark, samples.edge_case_rows())
    pad_id = 70_000
    pieces_df = pack_documents(docs_df, tokenizer_file, 2, tiers=(64, 256))
    pieces_by_sequence = defaultdict(list)
    for piece in sorted(pieces_df.collect(), key=lambda piece: piece.offset):
        pieces_by_sequence[piece.sequence_id].append(piece)
    sequences = assemble_sequences(pieces_df, pad_id).collect()
    assert len(sequences) == len(pieces_by_sequence) and any(
        sum(s.lengths) < s.tier for s in sequences
    )
    for sequence in sequences:
        seq_pieces = pieces_by_sequence[sequence.sequence_id]
        assert [*zip(sequence.doc_ids, sequence.lengths)] == [
            (p.doc_id, p.length) for p in seq_pieces
        ]
        padding = np.full(
            sequence.tier - sum(sequence.lengths), pad_id, "<u4"
        ).tobytes()
        assert (
            sequence.token_ids
            == b"".join(piece.token_ids for piece in seq_pieces) + padding
        )


def test_empty_input_returns_no_rows(spark, tokenizer_file):
    pieces_df = pack_documents(samples.documents(spark, []), tokenizer_file, 2)
    assert pieces_df.isEmpty() and assemble_sequences(pieces_df, 0).isEmpty()
