"""Small synthetic corpora for tests."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """anchor attention cell doc findings fingerprint first home found key label language
length overlap piece pool position rank root row score size slice spans start variant""".split()

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va".split()


def generate_text(seed: int, num_words: int, syllables: list[str] = _SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null/empty text, null/duplicate IDs, duplicate rows and long texts."""
    duplicate_text = generate_text(1, 60)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, duplicate_text),
        (4, duplicate_text),
        (5, duplicate_text),
        (5, generate_text(2, 40)),
        (None, duplicate_text),
        (None, None),
        (-7, "Ünïcödé 漢字 😀 \x00 " * 12),
        (2**62, "one"),
        (8, generate_text(3, 30_000)),
        (9, "x" * 40_000),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], **extra_columns: list
) -> DataFrame:
    """Build a three-partition DataFrame from (doc_id, text) rows, adding conflicting columns."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        **{
            name: pa.array(values, pa.string())
            for name, values in extra_columns.items()
        },
    }
    return with_conflicting_columns(
        spark.createDataFrame(pa.table(columns)).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, ignoring order but preserving duplicates."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))
