"""Mix document sources to target shares of words.

Sources get target word counts by weight.  A source whose target exceeds its size is taken
whole as often as it fits; the rest is chosen by weighted random sampling without replacement:
each document draws an exponential key divided by its quality weight, and the documents with
the smallest keys are taken until the target is reached.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 3
BINS = 4096


def word_count(text: str | Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size): all that the mix needs to know, so that joins before it don't shuffle texts."""
    return docs.select("doc_id", "source", word_count("text").alias("size"))


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_EPOCHS) -> DataFrame:
    """(source, source_size, target) for (source, size) rows.

    Sources in code point order, null last, take the weights in turn and share the total size by
    them.  No target exceeds ``most`` times its source's size: what is above is shared again among the
    others by weight.  In order of size per weight, the sources that hit that limit come first, so running
    sums over the sources tell where the limit stops to bind.
    """
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    known = per_source.withColumn("weight", weight).withColumn("limit", F.col("source_size") * most)
    every = Window.partitionBy()
    ratio = F.col("limit") / F.col("weight")
    by_ratio = Window.orderBy(ratio, F.asc_nulls_last("source"))
    capped = F.coalesce(F.sum("limit").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    heavy = F.sum("weight").over(by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rows = known.withColumn("level", (F.sum("source_size").over(every) - capped) / heavy)
    # The first source that its share doesn't push above its limit sets the level for all from there on.
    fits = F.when(F.col("level") <= ratio, F.struct(ratio.alias("ratio"), "source", "level"))
    level = F.min(fits).over(every)["level"]
    target = F.least(F.col("limit").cast("double"), level * F.col("weight"))
    return rows.withColumn("target", target).select("source", "source_size", "target")


def mix_sources(docs: DataFrame, quality: Column | None = None, seed: int = 0) -> DataFrame:
    """How many times the mix takes each document.

    ``docs`` has ``doc_id``, ``source`` and ``text``, or instead of the text its ``size`` (:func:`sizes`); ``quality`` is a positive
    weight (1 where it is null or not positive).  Returns (doc_id, source, size, source_size, target, copies, taken), sizes in
    words, one row for each row of ``docs``.  A document's key depends on its id, so reruns agree.

    A document is taken in the partial pass if at least half of it fits below what is left of the target, so a
    source misses its target by half a document at most.  Sums run over fixed ranges of the keys first
    and then within a range, so a source that holds most rows is never sorted in one task.
    """
    weight = F.lit(1.0) if quality is None else F.when(quality > 0, quality.cast("double")).otherwise(1.0)
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11).cast("double") + 0.5) * 2.0**-53
    size = word_count("text") if "text" in docs.columns else F.col("size")
    sized = docs.select("doc_id", "source", size.alias("size"), (-F.log(uniform) / weight).alias("key"))
    sized = sized.withColumn("bin", F.floor((1 - F.exp(-F.col("key"))) * BINS).cast("int"))
    bins = sized.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
    before = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.withColumn("below", F.coalesce(F.sum("bin_size").over(before), F.lit(0)))
    targets = source_targets(bins.select("source", F.col("bin_size").alias("size")))
    same = F.col("b.source").eqNullSafe(F.col("t.source"))
    plan = bins.alias("b").join(targets.alias("t"), same).select("b.source", "bin", "below", "source_size", "target")
    on = F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.bin") == F.col("p.bin"))
    rows = sized.alias("d").join(plan.alias("p"), on).select("d.*", "below", "source_size", "target")
    within = Window.partitionBy("source", "bin").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("below") + F.coalesce(F.sum("size").over(within), F.lit(0))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0).cast("int")
    left = F.col("target") - epochs * F.col("source_size")
    partial = (F.col("size") > 0) & (start + F.col("size") / 2 <= left)
    copies = epochs + partial.cast("int")
    return rows.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).cast("long").alias("taken"))


def with_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``quality``: 2 for documents labelled good, 0.5 for bad ones, null for unlabelled ones."""
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("label")).where("label is not null")
    named = docs.drop("quality").join(known, "doc_id", "left")
    return named.select(*[c for c in docs.columns if c != "quality"], F.when(F.col("label") > 0, 2.0).when(F.col("label") == 0, 0.5).alias("quality"))


def mixed(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` as the mix takes them: a document that is taken several times is as many rows.

    ``docs`` has a ``quality`` column.  Rows that repeat a doc_id are taken alike; rows without one are
    told apart by source and text.
    """
    unnamed = F.when(F.col("doc_id").isNull(), F.xxhash64("source", "text"))
    named = docs.withColumn("_id", F.struct("doc_id", unnamed.alias("unnamed")))
    taken = mix_sources(named.withColumn("doc_id", F.col("_id")), F.col("quality"), seed)
    copies = taken.groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies")).where("_copies > 0")
    return named.join(copies, "_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(docs.columns)
