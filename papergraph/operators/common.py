"""Shared building blocks: size-checked broadcasts and ordered indexes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from papergraph.session import run_dir
from papergraph.sources import storage

# A side is broadcast only when it has at most this many rows; above it the
# join shuffles both sides (with adaptive skew handling).
BROADCAST_MAX_ROWS = 2_000_000

# Lookup lists folded into an expression (stop words, category codes) must
# stay below this many entries; longer lists are joined instead.
LITERAL_MAX_ITEMS = 10_000


#: For each open ``intermediate_tables`` block, the tables stored in it.
_INTERMEDIATE: list[list[str]] = []


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``materialize`` stores within the block when it ends.

    What the block leaves behind must be stored with ``keep=True``; it then belongs
    to the block around this one, if there is one.
    """
    _INTERMEDIATE.append([])
    try:
        yield
    finally:
        for path in _INTERMEDIATE.pop():
            storage.delete(spark, path)


def broadcast_within(stored: DataFrame, most_bytes: int = 64 << 20) -> DataFrame:
    """Broadcast a stored table of numbers if it takes at most ``most_bytes``; else leave the join to the optimizer."""
    return F.broadcast(stored) if stored.count() * 8 * (len(stored.columns) + 1) <= most_bytes else stored


def materialize(df: DataFrame, keep: bool = False) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and continue from it.

    Used where a result feeds several later steps: the plan below it is cut,
    so it is neither recomputed nor re-analysed, the optimizer sees the real
    size of the stored table, and a lost executor only costs a re-read.
    """
    path = run_dir(df.sparkSession, "stage")
    if len(_INTERMEDIATE) > keep:
        _INTERMEDIATE[-1 - keep].append(path)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` if it has at most ``max_rows`` rows, else return it as is."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def small_list(df: DataFrame, column: str, max_items: int = LITERAL_MAX_ITEMS) -> list | None:
    """Distinct values of a small lookup column, or None when it is too long to inline."""
    values = [r[0] for r in df.select(column).distinct().limit(max_items + 1).collect()]
    if len(values) > max_items:
        return None
    return sorted(v for v in values if v is not None)


def ordered_index(df: DataFrame, order: list[Column], out: str) -> DataFrame:
    """Add a dense 0-based position of each row in the total order ``order``.

    The rows are range-partitioned on the order and sorted within partitions,
    each row takes its position inside its partition, and the counts of the
    earlier partitions are added.  No step gathers the rows into one task; only
    the per-partition counts (one row per partition) are combined.  The
    numbered rows are checkpointed so both passes see the same partitions.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = sorted_df.withColumn("__mid", F.monotonically_increasing_id())
    tagged = materialize(tagged)
    tagged = tagged.withColumn("__part", F.shiftright("__mid", 33)).withColumn(
        "__local", F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1)))
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__n").over(w), F.lit(0))).select(
        "__part", "__offset")
    return (tagged.join(F.broadcast(offsets), "__part")
            .withColumn(out, (F.col("__offset") + F.col("__local")).cast("long"))
            .drop("__mid", "__part", "__local", "__offset"))


def semi_join_ids(df: DataFrame, column: str, ids: DataFrame, id_column: str = "id",
                  how: str = "left_semi") -> DataFrame:
    """Keep (or with ``how='left_anti'`` drop) rows whose ``column`` is among ``ids``.

    The id set is broadcast when its size is bounded, which also protects the
    join from hot keys in ``df``; otherwise the join shuffles and adaptive
    execution splits skewed partitions.
    """
    keys = bounded_broadcast(ids.select(F.col(id_column).alias("__key")).distinct())
    return df.join(keys, F.col(column) == F.col("__key"), how)
