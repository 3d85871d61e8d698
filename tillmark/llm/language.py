"""Language identification using subword unigram models, marginalized over all segmentations.

Each language has its own distribution over one fixed public vocabulary of byte pieces. Text is
split into lowercase words, each prefixed with a space. Pieces never cross word boundaries, so the
forward algorithm (`lattice`) runs once per distinct word, and a text's log-likelihood is the sum
over its words.
"""

import os
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.errors import ConfigurationError
from tillmark.functions.literals import join_literals
from tillmark.llm.arrays import parent_indices, split_words
from tillmark.llm.corpus import make_text_udf, valid_text
from tillmark.llm.lattice import Lattice, Trie, build_trie, read_pieces
from tillmark.sources.scratch import stage

UNDETERMINED = "und"
DOCUMENTS_PER_LANGUAGE = 2_000
TRAINING_PASSES = 3
MAX_LANGUAGES = 256

# Probability mass spread uniformly over the vocabulary, so unseen pieces all get the same penalty.
_SMOOTHING = 0.01
_LATTICE_BYTES = 2**18
_CHUNK_BYTES = 2**23
_LANGUAGES_PER_BATCH = 8


class LanguageModel(NamedTuple):
    """Sorted language labels, their log priors, and one column of log probabilities per language."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    trie: Trie


def fit_languages(
    documents: DataFrame,
    vocabulary_file: str | os.PathLike,
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
    passes: int = TRAINING_PASSES,
) -> LanguageModel:
    """Fit a model per `lang` on `text` by expectation-maximization, with uniform initialization.

    A language with more than `documents_per_language` documents is trained on a hash-based sample
    of about that many whole texts; priors use the full counts. Executors compute the expected piece
    counts, so only one value per language and piece is collected. Rows with a null `lang` are
    skipped.
    """
    pieces = read_pieces(vocabulary_file)
    sc = documents.sparkSession.sparkContext
    trie = build_trie(pieces)
    labelled_df = documents.selectExpr("doc_id", "text", "string(lang)").filter(
        "lang IS NOT NULL"
    )
    doc_counts = sorted(
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ConfigurationError(f"lang has more than {MAX_LANGUAGES} values")
    log_probabilities = np.full(
        (len(pieces), len(doc_counts)), -np.log(len(pieces)), np.float32
    )

    sample_rates = [
        {"lang": lang, "language": lang_idx, "rate": documents_per_language / count}
        for lang_idx, (lang, count) in enumerate(doc_counts)
    ]
    hash_fraction = F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**53)) / 2**53
    word_counts_df = stage(
        join_literals(labelled_df, "lang", sample_rates, "language INT, rate DOUBLE")
        .filter(hash_fraction < F.col("rate"))
        .select("language", F.explode(F.split(valid_text(), r"\s+")).alias("word"))
        .filter("word != ''")
        .groupBy("language", "word")
        .count()
    )
    for _ in range(passes if doc_counts else 0):
        e_step = partial(_expected_counts, sc.broadcast((trie, log_probabilities)))
        expected_counts_df = word_counts_df.mapInArrow(
            e_step, "piece long, language long, count double"
        )
        totals = expected_counts_df.groupBy("piece", "language").sum("count").toArrow()
        piece_idx, lang_idx, total_counts = (
            column.to_numpy() for column in totals.columns
        )
        counts = np.zeros(log_probabilities.shape)
        counts[piece_idx, lang_idx] = total_counts
        discounted_probs = (1 - _SMOOTHING) * counts / np.maximum(1, counts.sum(axis=0))
        log_probabilities = np.log(discounted_probs + _SMOOTHING / len(pieces)).astype(
            np.float32
        )
    log_priors = np.log([count for _, count in doc_counts])
    return LanguageModel(
        [lang for lang, _ in doc_counts], log_priors, log_probabilities, trie
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, predicted language `lang_pred` and posterior probability `score`.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model has
    no languages. Ties are broken by language name. Predictions use the full text and nothing else.
    Null and duplicate ids pass through, other columns are ignored, and empty input returns no rows.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))
    return_type = "struct<lang_pred: string, score: double>"
    identify_udf = make_text_udf(
        partial(_identify_batch, broadcast_model), return_type, _CHUNK_BYTES
    )
    predictions_df = documents.select(
        "doc_id", identify_udf(valid_text()).alias("found")
    )
    return predictions_df.select("doc_id", "found.*")


def log_likelihoods(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Compute the log-likelihood of each text (rows) under each language (columns)."""
    words = split_words(texts, lower=True)
    encoded = words.values.dictionary_encode()
    text_idx = parent_indices(words.first)
    word_idx = encoded.indices.to_numpy()
    lattice = _build_lattice(encoded.dictionary.cast(pa.string()), model.trie)
    totals = np.zeros((len(texts), len(model.languages)))
    for start in range(0, len(model.languages), _LANGUAGES_PER_BATCH):
        batch_log_probs = model.log_probabilities[
            :, start : start + _LANGUAGES_PER_BATCH
        ].astype(float)
        for lang_idx, word_scores in enumerate(
            lattice.log_likelihoods(batch_log_probs).T, start
        ):
            totals[:, lang_idx] = np.bincount(
                text_idx, word_scores[word_idx], len(texts)
            )
    return totals


def _build_lattice(words: pa.Array, trie: Trie) -> Lattice:
    return Lattice(pc.binary_join_element_wise("", pc.utf8_lower(words), " "), trie)


def _expected_counts(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    trie, log_probabilities = shared.value
    counts = np.zeros(log_probabilities.shape)
    for batch in batches:
        languages = batch["language"].to_numpy()
        for lang_idx in np.unique(languages):
            lang_batch = batch.filter(languages == lang_idx)
            lang_log_probs = log_probabilities[:, lang_idx]
            lattice = _build_lattice(lang_batch["word"], trie)
            counts[:, lang_idx] += lattice.expected_counts(
                lang_log_probs, lang_batch["count"].to_numpy()
            )
    piece_idx, lang_idx = np.nonzero(counts)
    yield pa.record_batch(
        {"piece": piece_idx, "language": lang_idx, "count": counts[piece_idx, lang_idx]}
    )


def _identify_batch(shared: Broadcast, texts: pa.Array) -> pa.Array:
    model = LanguageModel(*shared.value)
    predicted_idx = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    if model.languages:
        log_joint = log_likelihoods(model, texts)[has_letters] + model.log_priors
        predicted_idx[has_letters] = log_joint.argmax(axis=1)
        scores[has_letters] = 1 / np.exp(
            log_joint - log_joint.max(axis=1, keepdims=True)
        ).sum(axis=1)
    labels = pa.array([*model.languages, UNDETERMINED]).take(predicted_idx)
    return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])
