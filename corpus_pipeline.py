"""Build training sequences from raw documents: filter, deduplicate, decontaminate, redact and pack.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
See each operator's docstring for edge-case handling. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.llm.decontamination import drop_contaminated
from tillmark.llm.quality import drop_low_quality
from tillmark.llm.queries import quality_model, read_table, training_pieces
from tillmark.llm.secret_scan import redacted_text
from tillmark.llm.simhash import drop_near_duplicates
from tillmark.sources.scratch import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on `labels`. With no labels, keep all."""
    return drop_low_quality(docs, quality_model(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark, since text around a match may leak the answer."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute `n_chars` for redacted rows only."""
    redacted = redacted_text()
    updates = {"text": redacted}
    if "n_chars" in docs.columns:
        n_chars = F.length(redacted).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.when(redacted != F.col("text"), n_chars).otherwise(
            F.col("n_chars")
        )
    return docs.withColumns(updates)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence piece, with its token IDs. Null text counts as empty."""
    return training_pieces(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, staging each output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
