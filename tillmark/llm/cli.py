"""Run one corpus job on a folder of Parquet tables, and store its result in a new folder."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillmark.errors import TillmarkError
from tillmark.llm import queries
from tillmark.llm.decontamination import find_overlap
from tillmark.llm.packing import assemble_sequences
from tillmark.llm.repeats import remove_repeats
from tillmark.llm.sharding import assign_shards, write_shards
from tillmark.llm.simhash import drop_near_duplicates
from tillmark.session import build_session


def _remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages, returning each document's remaining bytes and removed spans."""
    return remove_repeats(_read_documents(spark, data_dir))


def _drop_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one document from each cluster of near duplicates."""
    return drop_near_duplicates(_read_documents(spark, data_dir))


def _decontaminate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove benchmark overlap from each document and report the matched spans and items."""
    benchmark_df = queries.read_table(spark, data_dir, "benchmark")
    return find_overlap(_read_documents(spark, data_dir), benchmark_df)


def _build_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack token IDs into training sequences, each assigned to a step and device."""
    pieces_df = queries.training_pieces(_read_documents(spark, data_dir))
    return assemble_sequences(pieces_df, pad_id=queries.END_OF_DOCUMENT)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return queries.read_table(spark, data_dir, "documents")


# Jobs that produce a single output table.
TABLE_JOBS = {
    "extract": queries.page_texts,
    "languages": queries.document_languages,
    "quality": queries.quality_scores,
    "deduplicate": _drop_near_duplicates,
    "cut-repeats": _remove_repeats,
    "decontaminate": _decontaminate,
    "secrets": queries.secret_findings,
    "neighbours": queries.nearest_neighbours,
    "pack": _build_sequences,
}


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    spark = build_session(options.master)
    try:
        if options.job == "shard":
            sharded_df = assign_shards(
                _read_documents(spark, options.data_dir), ["doc_id"], options.shards
            )
            write_shards(sharded_df, options.output)
        else:
            TABLE_JOBS[options.job](spark, options.data_dir).write.parquet(
                options.output
            )
    except TillmarkError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    io_parser = argparse.ArgumentParser(add_help=False)
    io_parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and the like"
    )
    io_parser.add_argument("output", help="a folder that does not exist yet")
    parser = argparse.ArgumentParser(prog="python -m tillmark.llm", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, job in TABLE_JOBS.items():
        subparsers.add_parser(name, parents=[io_parser], help=job.__doc__)
    shard = subparsers.add_parser(
        "shard", parents=[io_parser], help="The documents in balanced shards."
    )
    shard.add_argument("--shards", type=int, default=queries.SHARDS)
    return parser
