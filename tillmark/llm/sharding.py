"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Rows and virtual nodes are hashed onto a 64-bit ring. Each row is assigned to the next node
clockwise, skipping nodes whose shard is full. See Mirrokni, Thorup and Zadimoghaddam, "Consistent
hashing with bounded loads" (2018).

Rows are assigned in bulk. The ring is split into *slices* at every node and along a uniform grid.
Spark counts the rows per slice, and those counts map each slice's rank ranges to shards. Ranking
within slices is the only shuffle of the rows, and no Python runs on the executors. A slice skewed
by a hot key is salted into sub-partitions (*lanes*), which are counted and ranked separately.
"""

import os
from bisect import bisect_left
from collections import deque
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmark.errors import ConfigurationError
from tillmark.functions.literals import literal_frame

VIRTUAL_NODES = 256
GRID_BITS = 14
MIN_LANE_ROWS = 10_000
ROWS_PER_FILE = 100_000

# Caps the counts that are collected and broadcast, regardless of the data. Lanes at most double it.
MAX_SLICES = 2**20

_STOPS = (
    "slice LONG, lane LONG, first LONG, last LONG, shard INT, first_slot LONG, hops INT"
)


def assign_shards(
    rows: DataFrame,
    key: Sequence[str],
    shards: int,
    *,
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
    grid_bits: int = GRID_BITS,
) -> DataFrame:
    """Add each row's `shard`, zero-based `slot` within it, and number of `hops` past full shards.

    Without `slack`, shard row counts differ by at most one. With it, a shard may exceed the mean by
    that fraction, and fewer rows move when rows or shards are added. The input is read more than
    once, so stage it first if it is expensive or non-deterministic.

    Null keys are treated like any other. Rows with equal keys hash to the same ring position, are
    ranked by content hash and overflow normally, so even a third of all rows may share a key. Other
    columns pass through unless they collide with one of the three new names. Empty input produces
    empty output.
    """
    if min(shards, virtual_nodes, grid_bits) < 1 or slack < 0:
        raise ConfigurationError(
            "shards, virtual_nodes and grid_bits must be positive, slack >= 0"
        )
    if shards * virtual_nodes + 2**grid_bits > MAX_SLICES:
        raise ConfigurationError(
            f"the ring's nodes and grid may make {MAX_SLICES} slices at most"
        )
    spark, shift = rows.sparkSession, 64 - grid_bits
    ring = ring_nodes(spark, shards, virtual_nodes)
    hashed = (
        rows.select(F.struct("*").alias("row"), F.xxhash64(*key).alias("position"))
        .withColumn("cell", F.shiftright("position", shift))
        .join(F.broadcast(_points_by_cell(ring, shift)), "cell", "left")
        .select("row", "position", _slice_end(shift).alias("slice"))
        .withColumn("content", F.xxhash64(F.to_json("row")))
    )
    hashed, sizes = _assign_lanes(hashed, 2**grid_bits)
    assignments = literal_frame(
        spark,
        _iter_shard_assignments(sizes, sorted(ring.collect()), shards, slack),
        _STOPS,
    )
    rank_window = Window.partitionBy("slice", "lane").orderBy("position", "content")
    return (
        hashed.withColumn("rank", F.row_number().over(rank_window) - 1)
        .join(F.broadcast(assignments), ["slice", "lane"])
        .filter("rank BETWEEN first AND last")
        .select(
            *(
                F.col("row")[name].alias(name)
                for name in rows.columns
                if not _is_shard_column(name)
            ),
            "shard",
            F.expr("first_slot + rank - first").alias("slot"),
            "hops",
        )
    )


def write_shards(
    sharded: DataFrame,
    output_dir: str | os.PathLike,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Write the output of `assign_shards` as Parquet to `<output_dir>/shard=<s>/shard_part=<n>`.

    Each part is one file of `rows_per_file` consecutive slots in order, so a large shard is written
    in parallel and a reader can resume at any slot. `output_dir` must not already exist. Any
    existing `shard_part` column is overwritten.
    """
    if rows_per_file < 1:
        raise ConfigurationError("rows_per_file must be positive")
    partition_cols = ["shard", "shard_part"]
    parts = sharded.withColumn("shard_part", F.expr(f"slot DIV {rows_per_file}"))
    sorted_parts = parts.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, "slot"
    )
    sorted_parts.write.partitionBy(*partition_cols).parquet(os.fspath(output_dir))


def ring_nodes(
    spark: SparkSession, shards: int, virtual_nodes: int = VIRTUAL_NODES
) -> DataFrame:
    """Return each virtual node's `point` and `shard`. Adding a shard moves no existing points."""
    shard = F.expr(f"int(id DIV {virtual_nodes})")
    replica = F.col("id") % virtual_nodes
    nodes = spark.range(shards * virtual_nodes, numPartitions=1)
    return nodes.select(F.xxhash64(shard, replica).alias("point"), shard.alias("shard"))


def _is_shard_column(name: str) -> bool:
    return name.lower() in ("shard", "slot", "hops")


def _points_by_cell(ring: DataFrame, shift: int) -> DataFrame:
    cell = F.shiftright("point", shift).alias("cell")
    return ring.groupBy(cell).agg(F.collect_list("point").alias("points"))


def _slice_end(shift: int) -> Column:
    """Return the end position that identifies a slice: the next node in its cell, or cell end."""
    next_node = F.array_min(
        F.filter("points", lambda point: point >= F.col("position"))
    )
    return F.coalesce(next_node, F.col("position").bitwiseOR(2**shift - 1))


def _assign_lanes(
    hashed: DataFrame, cells: int
) -> tuple[DataFrame, list[tuple[int, int, int]]]:
    """Salt skewed slices with a `lane` column. Return the rows and (slice, lane, count) tuples."""
    sizes = hashed.groupBy("slice").count().collect()
    lane_size = max(MIN_LANE_ROWS, 2 * sum(size for _, size in sizes) // cells)
    skewed = [
        {"slice": end, "lanes": -(-size // lane_size)}
        for end, size in sizes
        if size > lane_size
    ]
    if not skewed:
        return hashed.withColumn("lane", F.lit(0)), [
            (end, 0, size) for end, size in sizes
        ]
    lane_counts = F.broadcast(
        literal_frame(hashed.sparkSession, skewed, "slice LONG, lanes LONG")
    )
    lane = F.expr("pmod(content, nvl(lanes, 1))")
    salted = hashed.join(lane_counts, "slice", "left").withColumn("lane", lane)
    return salted, salted.groupBy("slice", "lane").count().collect()


def _iter_shard_assignments(
    sizes: list[tuple[int, int, int]],
    nodes: list[tuple[int, int]],
    shards: int,
    slack: float,
) -> Iterator[dict]:
    """Map each lane's rank ranges to shards. Each full shard adds at most one extra entry.

    All rows try their primary node before any tries its second, so an overflow row never displaces
    a row from its primary shard.
    """
    total = sum(size for *_, size in sizes)
    points = [point for point, _ in nodes]
    capacity, remainder = divmod(total + int(total * slack), shards)
    limits = [capacity + (shard < remainder) for shard in range(shards)]
    loads = [0] * shards
    pending = deque((*entry, 0, 0) for entry in sorted(sizes))
    while pending:
        end, lane, size, first, hops = pending.popleft()
        _, shard = nodes[(bisect_left(points, end) + hops) % len(nodes)]
        if num_assigned := min(size - first, limits[shard] - loads[shard]):
            ranks = {
                "slice": end,
                "lane": lane,
                "first": first,
                "last": first + num_assigned - 1,
            }
            yield {**ranks, "shard": shard, "first_slot": loads[shard], "hops": hops}
            loads[shard] += num_assigned
        if first + num_assigned < size:
            pending.append((end, lane, size, first + num_assigned, hops + 1))
