import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm import samples
from tillmark.llm import queries
from tillmark.llm.corpus import vocabulary_file
from tillmark.llm.language import fit_languages, identify_languages, log_likelihoods
from tillmark.llm.lattice import Lattice, build_trie, read_pieces

# Syllables for two synthetic test languages.
SYLLABLES = {"north": "sk vi rø ck tja".split(), "south": "λο μα νι πε ρα".split()}


def segmentations(word: bytes, pieces: list[bytes]):
    if not word:
        yield []
    for piece_id, piece in enumerate(pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest] for rest in segmentations(word[len(piece) :], pieces)
            )


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_file(queries.LANGUAGE_VOCABULARY)


@pytest.fixture(scope="module")
def model(spark, vocabulary):
    langs = ["north", "south"] * 20
    rows = [
        (n, samples.generate_text(n, 40, SYLLABLES[lang]))
        for n, lang in enumerate(langs)
    ]
    rows, langs = [*rows, (None, None), (1, "unlabelled")], [*langs, "north", None]
    return fit_languages(samples.documents(spark, rows, lang=langs), vocabulary)


@pytest.mark.parametrize("section_bytes", [1, 2, 3, 5, 256])
def test_lattice_sums_over_all_segmentations(section_bytes):
    pieces = [b"a", b"b", b"ab", b"ba", b"aa", b"abab", b"bbb"]
    words = [b"ababab", b"a", b"bbbbaab", b"aaaaaaa"]
    weights = np.array([1, 2, 3, 4])
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(pieces)))
    likelihoods, counts = [], np.zeros(len(pieces))
    for word, weight in zip(words, weights):
        paths = [
            (path, probabilities[path].prod()) for path in segmentations(word, pieces)
        ]
        likelihoods.append(sum(probability for _, probability in paths))
        for path, probability in paths:
            np.add.at(counts, path, weight * probability / likelihoods[-1])
    lattice = Lattice(pa.array(words), build_trie(pieces), section_bytes)
    assert np.allclose(
        lattice.log_likelihoods(np.log(probabilities)), np.log(likelihoods)
    )
    assert np.allclose(lattice.expected_counts(np.log(probabilities), weights), counts)


def test_per_word_scoring_matches_full_text_forward_pass(model, vocabulary):
    piece_to_id = {
        piece: piece_id for piece_id, piece in enumerate(read_pieces(vocabulary))
    }
    text = " skvi røck, λομα skvi 42".encode()
    scores = log_likelihoods(model, pa.array(["Skvi  RØCK,\nλομα skvi 42"]))[0]
    for score, log_probabilities in zip(scores, model.log_probabilities.T, strict=True):
        forward = [1.0] + [0.0] * len(text)
        for end in range(1, len(text) + 1):
            for start in range(end):
                if (piece_id := piece_to_id.get(text[start:end])) is not None:
                    forward[end] += forward[start] * math.exp(
                        log_probabilities[piece_id]
                    )
        assert score == pytest.approx(math.log(forward[-1]))
    assert np.allclose(np.exp(model.log_probabilities.astype(float)).sum(axis=0), 1)


@pytest.mark.parametrize(
    "run",
    [
        "." * 900,
        "我们的语言没有空格" * 60,
        samples.generate_text(1, 300).replace(" ", ""),
    ],
    ids=["dots", "chinese", "latin"],
)
def test_lattice_covers_all_segmentations_of_long_text_without_spaces(vocabulary, run):
    pieces = read_pieces(vocabulary)
    text = run.encode()
    log_probabilities = np.log(np.random.default_rng(0).dirichlet(np.ones(len(pieces))))
    scores = dict(zip(pieces, log_probabilities))
    max_len = max(map(len, pieces))
    forward = [0.0]
    for end in range(1, len(text) + 1):
        starts = (
            start
            for start in range(max(0, end - max_len), end)
            if text[start:end] in scores
        )
        forward.append(
            np.logaddexp.reduce([forward[i] + scores[text[i:end]] for i in starts])
        )
    lattice = Lattice(pa.array([text, b"a", text]), build_trie(pieces))
    expected = [forward[-1], scores[b"a"], forward[-1]]
    assert lattice.log_likelihoods(log_probabilities) == pytest.approx(
        expected, rel=1e-12
    )


def test_predicts_from_full_text_and_marks_text_without_letters_undetermined(
    spark, model
):
    north, south = (
        samples.generate_text(99, 3000, SYLLABLES[lang]) for lang in ("north", "south")
    )
    rows = [
        (101, f"{north[:2000]} {south}"),
        (102, north.upper()),
        (103, "12 + 3 = 15 😀"),
    ]
    predictions = identify_languages(
        samples.documents(spark, rows + samples.edge_case_rows()), model
    ).collect()
    assert len(predictions) == len(rows + samples.edge_case_rows()) and all(
        0 <= r.score <= 1 for r in predictions
    )
    by_id = {row.doc_id: (row.lang_pred, round(row.score, 3)) for row in predictions}
    assert [by_id[101], by_id[102]] == [("south", 1), ("north", 1)]
    assert {by_id[doc_id] for doc_id in (1, 2, 3, 103)} == {("und", 0)}
    assert {by_id[doc_id][0] for doc_id in (-7, 8, 9)} <= set(SYLLABLES)


def test_held_out_accuracy_meets_threshold(spark, medium_data):
    predictions = queries.document_languages(spark, medium_data).toArrow().to_pandas()
    assert list(predictions.held_out) == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in predictions.doc_id
    ]
    ground_truth = pq.read_table(f"{medium_data}/documents.parquet").to_pandas()
    held_out = predictions[predictions.held_out].merge(ground_truth)
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.95


def test_empty_tables(spark, vocabulary):
    empty_df = samples.documents(spark, [], lang=[])
    model = fit_languages(empty_df, vocabulary)
    assert identify_languages(empty_df, model).isEmpty()
    assert samples.row_multiset(
        identify_languages(samples.documents(spark, [(1, "a")]), model)
    ) == {(1, "und", 0.0): 1}
