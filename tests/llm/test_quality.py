import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm import samples
from tillmark.llm import attention, queries
from tillmark.llm.passages import PASSAGE_BYTES, extract_passage_features
from tillmark.llm.quality import drop_low_quality, fit_quality, score_quality

# Synthetic, deliberately corrupted text for the tests.
SPAM_TEXT = "BUY!! NOW$$$ " * 60


def label_table(spark, labels: list[tuple]):
    columns = {
        "doc_id": pa.array([label[0] for label in labels], pa.int64()),
        "quality": pa.array([label[1] for label in labels], pa.int32()),
    }
    return samples.with_conflicting_columns(spark.createDataFrame(pa.table(columns)))


def training_rows() -> list[tuple[int, str]]:
    """Return clean documents for odd IDs and ones with spam at varying offsets for even IDs."""
    return [
        (
            n,
            f"{samples.generate_text(n, 7 * n)} {'' if n % 2 else SPAM_TEXT}{samples.generate_text(-n, 300)}",
        )
        for n in range(80)
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, n % 2) for n in range(80)] + [
        (None, 1),
        (3, None),
        (5, 1),
        (6, 1),
        (999, 0),
    ]
    return fit_quality(
        samples.documents(spark, training_rows()), label_table(spark, labels)
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = attention.initial_weights(5, rng)
    weights.classifier[:] = rng.normal(size=len(weights.classifier))
    passages = rng.normal(size=(9, 5))
    offsets = np.array([0, 1, 4, 9])
    labels = np.array([1, 0, 1])

    def compute_loss() -> float:
        probability = attention.forward(weights, passages, offsets).probability
        return -np.log(np.where(labels, probability, 1 - probability)).mean()

    for param, grad in zip(
        weights, attention.gradient(weights, passages, offsets, labels)
    ):
        delta = 1e-7 * rng.normal(size=param.shape)
        base_loss = compute_loss()
        param += delta
        assert compute_loss() - base_loss == pytest.approx(
            (grad * delta).sum(), rel=1e-3
        )
        param -= delta


def test_passage_features_cover_each_text_and_are_batch_independent():
    texts = [(text or "").encode() for _, text in samples.edge_case_rows()]
    batched, offsets = extract_passage_features(pa.array(texts))
    assert np.diff(offsets).tolist() == [
        max(1, -(-len(text) // PASSAGE_BYTES)) for text in texts
    ]
    unbatched = np.vstack(
        [extract_passage_features(pa.array([text]))[0] for text in texts]
    )
    assert np.array_equal(batched, unbatched)


def test_attention_detects_spam_passage_at_end_of_long_text(spark, model):
    clean_text = samples.generate_text(500, 1500)
    documents = samples.documents(
        spark, [(1, clean_text), (2, f"{clean_text} {SPAM_TEXT}")]
    )
    clean_row, spam_row = score_quality(documents, model).orderBy("doc_id").collect()
    assert (clean_row.predicted, spam_row.predicted) == (1, 0)
    assert (
        sum(spam_row.attention) == pytest.approx(1)
        and sum(spam_row.attention[-2:]) > 0.5
    )
    filtered_df = drop_low_quality(documents, model)
    assert samples.row_multiset(filtered_df) == samples.row_multiset(
        documents.where("doc_id = 1")
    )


def test_model_is_invariant_to_row_order_and_duplicates(spark, model):
    rows = training_rows()[::-1] * 2
    labels = [(n, n % 2) for n in range(80)]
    refit_model = fit_quality(
        samples.documents(spark, rows), label_table(spark, labels)
    )
    assert all(map(np.allclose, model, refit_model))


def test_held_out_recall_is_high_for_each_class(spark, medium_data):
    labels = pq.read_table(f"{medium_data}/labels.parquet").to_pandas()
    scores = queries.quality_scores(spark, medium_data).toArrow().to_pandas()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scores.doc_id
    ]
    assert list(scores.predicted) == list(scores.score >= 0.3)
    held_out = scores[scores.held_out].merge(labels)
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9


def test_edge_case_rows_are_scored_and_duplicates_score_equally(spark, model):
    rows = samples.edge_case_rows()
    scored = score_quality(samples.documents(spark, rows), model).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert len({row.score for row in scored if row.doc_id in (1, 2)}) == 1
    assert len({row.score for row in scored if row.doc_id == 4}) == 1


def test_handles_empty_tables(spark):
    documents = samples.documents(spark, [(1, "text")])
    model = fit_quality(documents, label_table(spark, []))
    assert samples.row_multiset(
        score_quality(documents, model), "score", "predicted"
    ) == {(0.5, 1): 1}
    assert score_quality(samples.documents(spark, []), model).isEmpty()
