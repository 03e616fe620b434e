"""Gap-free row numbers 1..n in a global order, computed in parallel.

A window without PARTITION BY would sort every row in one task.  Instead the rows are
range-partitioned on the full ordering (Spark samples the key to balance the ranges,
which also splits one huge campaign across tasks), sorted inside each range, and each
row takes its position inside its range.  Per-range row counts -- one row per
partition, so their size is bounded by the partition count, not the data -- give each
range its offset.

Both passes must see the same ranges, so the ranged rows -- with their range id and
position stored as columns -- are written once to a new folder below the shared
checkpoint folder and read back; a lost executor then re-reads files instead of
re-sampling the ranges.  (``DataFrame.checkpoint`` would compute the plan twice: once
to count it and once to write it.)
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.store import scratch_path, tasks_for

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits
_COPIES_AT_ONCE = 100_000


def _told_apart(df: DataFrame) -> DataFrame:
    """``df`` with ``_copy`` numbering the copies of each row.

    Copies are counted, which starts before the shuffle, and made again a few at a time; the range partitioning
    that follows spreads those of one row over tasks.
    """
    counted = df.groupBy(*df.columns).agg((F.count(F.lit(1)) - 1).alias("_last"))
    parts = counted.withColumn("_first", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_last"), F.lit(_COPIES_AT_ONCE))))
    return parts.select(*df.columns, F.explode(F.sequence("_first", F.least(F.col("_first") + _COPIES_AT_ONCE - 1, F.col("_last")))).alias("_copy"))


def number_rows(df: DataFrame, order: Sequence[Column], name: str, start: int = 1,
                partitions: int | None = None, distinct: bool = False, from_files: bool = False) -> DataFrame:
    """Add column ``name`` numbering the rows ``start``, ``start + 1``, ... by ``order``.

    ``order`` must be total (include tie-breakers) for the numbers to be repeatable.
    The column is added first; the other columns keep their order.

    Exact copies share every sort value, so no range bound could split a huge group of them.  They are counted
    and told apart by their number first (:func:`_told_apart`); ``distinct`` says that there are none.  ``from_files`` says that
    ``df`` is read from stored files without a shuffle.  Then a row's place there tells copies apart, the same each time a task
    runs, and rows are shuffled once instead of twice, into as many ranges as the files' size asks for.
    """
    spark = df.sparkSession
    full = [*order, F.col("_copy")]
    if from_files:
        partitions = partitions or tasks_for(df, spark.sparkContext.defaultParallelism)
        told = df.withColumn("_copy", F.monotonically_increasing_id())
    else:
        told = df.withColumn("_copy", F.lit(0)) if distinct else _told_apart(df)
    ranged = told.repartitionByRange(partitions, *full) if partitions else told.repartitionByRange(*full)
    staged = (
        ranged.sortWithinPartitions(*full)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND((1 << _POSITION_BITS) - 1))
    )
    cut = scratch_path(spark, f"numbered-{name}")
    staged.write.option("compression", "zstd").parquet(cut)
    staged = spark.read.parquet(cut)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        staged.groupBy("_range")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        .select("_range", "_offset")
    )
    numbered = staged.join(F.broadcast(offsets), "_range").withColumn(
        name, (F.col("_offset") + F.col("_pos") + F.lit(start)).cast("bigint")
    )
    return numbered.select(name, *df.columns)
