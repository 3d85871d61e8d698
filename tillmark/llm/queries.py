"""Entry points that run each corpus operator as `query(spark, data_dir)` on Parquet tables.

Each query applies its operator to a full table and reports texts and token ids as digests. Call
the operator directly to get the underlying texts, spans and ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.llm import neighbours
from tillmark.llm.attention import Weights
from tillmark.llm.corpus import text_bytes, vocabulary_file
from tillmark.llm.decontamination import find_overlap
from tillmark.llm.language import fit_languages, identify_languages
from tillmark.llm.main_text import extract_main_text
from tillmark.llm.packing import pack_documents
from tillmark.llm.quality import fit_quality, score_quality
from tillmark.llm.repeats import remove_repeats
from tillmark.llm.secret_scan import BASE_KINDS, KINDS, find_secrets
from tillmark.llm.sharding import assign_shards
from tillmark.llm.simhash import near_duplicate_classes
from tillmark.sources.locations import find_first_existing

PACKING_TOKENIZER = "word_bpe_49k.json"
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
END_OF_DOCUMENT = 2
NEIGHBOURS = 20
QUERY_STRIDE = 20
SHARDS = 24


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`, raising a clear error if it is missing."""
    return spark.read.parquet(
        find_first_existing(spark, [f"{data_dir}/{name}.parquet"]).uri
    )


def quality_model(documents: DataFrame, data_dir: str) -> Weights:
    """Fit the quality classifier on the labels in `data_dir`, holding out one of five folds."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return fit_quality(documents, labels.filter(~_in_fold(0, of=5)))


def training_pieces(documents: DataFrame) -> DataFrame:
    """Pack documents into sequences of up to 4,096 tokens and add a checksum per piece."""
    pieces = pack_documents(
        documents, vocabulary_file(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(*pieces.columns[:3], checksum, *pieces.columns[3:])


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 100 bytes and summarize the result per document."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_quality(documents, quality_model(documents, data_dir))
    return scored.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), "score", "predicted"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    query_vectors = embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return neighbours.search(
        neighbours.build_index(embeddings), query_vectors, NEIGHBOURS
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram benchmark overlap: words covered and items matched."""
    documents, benchmark = (
        read_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return find_overlap(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, dropping menus, adverts, comments and markup."""
    return extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each tokenized document piece in the training sequences and steps."""
    return training_pieces(read_table(spark, data_dir, "documents")).drop("token_ids")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards whose row counts differ by at most one.

    The `law` column records this balancing criterion. The hash ring is keyed by `doc_id`, so
    duplicate texts are distributed like any others. `grown_shard` is null because, with bounded
    loads, the key alone does not determine the shard.
    """
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes()).cast("long") + 8).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
    )
    return assign_shards(documents, ["doc_id"], SHARDS).select(
        *documents.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "hops",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate cluster (Hamming distance up to 2)."""
    clusters = near_duplicate_classes(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials in each document: counts per known pattern and all detected spans.

    A span covers the full match, so for an assignment it includes the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def to_match_span(finding: Column) -> Column:
        order = F.array_position(F.lit(list(KINDS)), finding["kind"])
        other_fields = (finding[field].alias(field) for field in ("end", "kind"))
        return F.struct(
            finding["match_start"].alias("start"), order.alias("order"), *other_fields
        )

    def format_spans(findings: Column | str) -> Column:
        matches = F.sort_array(F.transform(findings, to_match_span))
        spans = F.transform(
            matches, lambda m: F.concat_ws(":", m["kind"], m["start"], m["end"])
        )
        return F.array_join(spans, ",")

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding one of four folds out of training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = fit_languages(
        documents.filter(~held_out), vocabulary_file(LANGUAGE_VOCABULARY)
    )
    predictions = identify_languages(documents, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _in_fold(fold: int, *, of: int) -> Column:
    """Check if the CRC-32 of `doc_id` as text, modulo `of`, is `fold`. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
