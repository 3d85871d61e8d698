"""Document quality classifier with attention pooling over all passages.

Only documents have labels, so this is multiple-instance learning (see `attention`) over passage
features (see `passages`). The network is trained on a bounded sample of the labelled documents.
Scoring is a projection over whole texts and needs no shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmark.llm.arrays import lengths_to_offsets
from tillmark.llm.attention import Weights, forward, train
from tillmark.llm.corpus import document_key, text_bytes, make_text_udf
from tillmark.llm.passages import NUM_FEATURES, extract_passage_features

THRESHOLD = 0.3
TRAINING_DOCUMENTS = 10_000
TRAINING_BYTES = 2**25


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = TRAINING_DOCUMENTS,
    max_bytes: int = TRAINING_BYTES,
    seed: int = 42,
) -> Weights:
    """Train a model to predict `labels.quality` (0 or 1, joined on `doc_id`) from text alone.

    Training uses a hash-based sample of at most `max_documents` whole texts, totalling at most
    `max_bytes`. Null ids and labels are skipped, rows are deduplicated, and conflicting labels
    resolve to the minimum. With no labels, the model scores every document 0.5.
    """
    valid_labels_df = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
    )
    texts = documents.select(
        "doc_id", document_key().alias("key"), text_bytes().alias("text")
    )
    sample_order = [F.xxhash64("key", F.lit(seed)), F.col("key")]
    sampled_keys_df = (
        texts.select("doc_id", "key", F.length("text").alias("size"))
        .filter(F.col("size") <= max_bytes)
        .distinct()
        .join(valid_labels_df, "doc_id")
        .orderBy(*sample_order)
        .limit(max_documents)
        .withColumn("size", F.sum("size").over(Window.orderBy(*sample_order)))
        .filter(F.col("size") <= max_bytes)
    )
    features = make_text_udf(_feature_lists, "array<float>")("text")
    sample = (
        texts.join(F.broadcast(sampled_keys_df.select("key", "label")), "key")
        .dropDuplicates(["key"])
        .select("key.*", "label", features.alias("features"))
        .toArrow()
        .sort_by([("doc", "ascending"), ("variant", "ascending")])
    )
    bags = sample["features"].combine_chunks()
    offsets = lengths_to_offsets(bags.value_lengths().to_numpy() // NUM_FEATURES)
    passage_features = bags.flatten().to_numpy().reshape(-1, NUM_FEATURES)
    return train(passage_features, offsets, sample["label"].to_numpy(), seed)


def score_quality(
    documents: DataFrame, model: Weights, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's `doc_id`, `score` (0 to 1), `predicted` label and per-passage `attention`.

    Null text is scored as one empty passage. Each row is scored independently, regardless of its
    id. Other columns are ignored, and empty input produces empty output.
    """
    scored_df = documents.select("doc_id", _score_column(model).alias("scored"))
    predicted = (F.col("scored.score") >= threshold).cast("int").alias("predicted")
    return scored_df.select("doc_id", "scored.score", predicted, "scored.attention")


def drop_low_quality(
    documents: DataFrame, model: Weights, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least `threshold`, with all columns unchanged."""
    return documents.filter(_score_column(model)["score"] >= threshold)


def _score_column(model: Weights) -> Column:
    score_udf = make_text_udf(
        partial(_score_batch, model), "struct<score: double, attention: array<float>>"
    )
    return score_udf(text_bytes())


def _feature_lists(texts: pa.Array) -> pa.Array:
    passage_features, offsets = extract_passage_features(texts)
    return pa.ListArray.from_arrays(offsets * NUM_FEATURES, passage_features.ravel())


def _score_batch(model: Weights, texts: pa.Array) -> pa.Array:
    passage_features, offsets = extract_passage_features(texts)
    result = forward(model, passage_features, offsets)
    attention = pa.ListArray.from_arrays(offsets, result.attention.astype(np.float32))
    # Round so identical texts tie: floating-point error in a matrix product varies with the batch.
    score = result.probability.round(10)
    return pa.StructArray.from_arrays([score, attention], ["score", "attention"])
