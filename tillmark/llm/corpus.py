"""Shared helpers for corpus operators: document keys, text UDFs and vocabulary files."""

import os
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmark.errors import ConfigurationError
from tillmark.llm.arrays import byte_lengths, chunk_slices

CHUNK_BYTES = 2**20
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

# Per-row overhead added when sizing chunks, to bound the row count when texts are very short.
_BYTES_PER_ROW = 256


def text_bytes(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def valid_text(column: str = "text") -> Column:
    """Replace invalid UTF-8 sequences with U+FFFD, treating null as empty."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def document_key() -> Column:
    """Build a sortable document key that handles null or duplicate `doc_id` values.

    Null IDs sort last. Rows with the same ID are distinguished by a hash of their text, and rows
    with the same ID and hash are treated as the same document.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    content_hash = F.xxhash64(F.isnull("doc_id"), text_bytes())
    return F.struct(doc_id.alias("doc"), content_hash.alias("variant"))


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that maps an array of texts to an array of results.

    `func` receives whole texts in chunks of about `chunk_bytes`, regardless of Spark's batch size,
    along with the matching slices of any additional columns. The texts must not be null.
    """

    @F.arrow_udf(return_type)
    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = chunk_slices(byte_lengths(columns[0]) + _BYTES_PER_ROW, chunk_bytes)
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    return apply_in_chunks


def vocabulary_file(filename: str, directory: str | os.PathLike | None = None) -> Path:
    """Return the path to a public tokenizer's file in `directory` (default: $TOKENIZER_DIR)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ConfigurationError(
            f"set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return Path(directory) / filename
