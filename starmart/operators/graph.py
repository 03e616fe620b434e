"""Connected components of a bipartite graph of items and the attributes they share.

Items that share an attribute value are linked; a component is the transitive closure
of links.  Labels propagate as minima: each attribute value takes the smallest label
of its items, each item the smallest label of its values.  Every label is an item of
the same component, so each round also lets every item adopt its label's label
(pointer jumping), which halves the remaining distance along a chain: a chain of n
links settles in about log2(n) rounds instead of n.  The grouped minima are partially
aggregated, so one value shared by a third of all items costs one partial minimum per
task.  Each round's labels are written to the shared checkpoint folder to keep the
lineage short and to survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.store import scratch_path


def connected_components(pairs: DataFrame, item: str, value: str) -> DataFrame:
    """Label every item with the smallest item of its component.

    ``pairs`` holds (item, value) rows; a NULL value links nothing but keeps the item.
    Returns (item, component, component_size).
    """
    spark = pairs.sparkSession
    links = pairs.where(F.col(value).isNotNull()).select(item, value).distinct()
    items = pairs.select(item).distinct()
    labels = items.select(item, F.col(item).alias("_label"))
    rounds = 0
    while True:
        rounds += 1
        value_min = links.join(labels, item).groupBy(value).agg(F.min("_label").alias("_vlabel"))
        proposed = links.join(value_min, value).groupBy(item).agg(F.min("_vlabel").alias("_new"))
        spread = labels.join(proposed, item, "left").select(
            item, "_label", F.least(F.col("_label"), F.coalesce(F.col("_new"), F.col("_label"))).alias("_step"),
        )
        hops = spread.select(F.col(item).alias("_via"), F.col("_step").alias("_jump"))
        updated = spread.join(hops, spread["_step"] == hops["_via"], "left").select(
            item, F.least(F.col("_step"), F.coalesce(F.col("_jump"), F.col("_step"))).alias("_new_label"),
            "_label",
        ).select(item, F.col("_new_label").alias("_label"), (F.col("_new_label") < F.col("_label")).alias("_moved"))
        cut = scratch_path(spark, f"components-round{rounds}")
        updated.write.parquet(cut)
        updated = spark.read.parquet(cut)
        moved = updated.where(F.col("_moved")).limit(1).count()
        labels = updated.select(item, "_label")
        if moved == 0:
            break
    sizes = labels.groupBy("_label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "_label").select(item, F.col("_label").alias("component"), "component_size")
