"""Connected components of a graph given as links between integer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each id over undirected ``links`` (a, b).

    Returns (id, component) for ids that have a link.  Two steps alternate on the links
    until nothing changes: each id hands its larger neighbours to its smallest one, then
    each id hands all its neighbours to its smallest.  The links turn into stars in about
    log(n) rounds, never number more than at the start, and each round only takes grouped
    minima and one join, so an id with very many links stays spread over tasks.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(), "links")
    while True:
        both = edges.union(edges.select("lo", "hi")).toDF("id", "other")
        lowest = both.groupBy("id").agg(F.min("other").alias("m")).select("id", F.least("id", "m").alias("m"))
        large = both.where("other > id").join(lowest, "id").select(F.col("other").alias("hi"), F.col("m").alias("lo"))
        large = stored(large.where("hi <> lo").distinct(), "links")
        parent = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(parent, "hi").select(
            F.explode(F.array(F.struct("hi", F.col("m").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))).alias("e")
        ).select("e.*")
        after = stored(small.where("hi <> lo").distinct(), "links")
        # A forest of stars: no id has two parents, and no parent has one.
        deep = after.select(F.col("lo").alias("hi")).join(after, "hi", "left_semi").limit(1).count()
        twice = after.groupBy("hi").count().where("count > 1").limit(1).count()
        edges = after
        if not deep and not twice:
            break
    roots = edges.select(F.col("lo").alias("id"), F.col("lo").alias("component")).distinct()
    return edges.select(F.col("hi").alias("id"), F.col("lo").alias("component")).union(roots)
