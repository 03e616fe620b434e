"""Approximate nearest neighbours with several shifted space-filling curves.

Vectors are projected to a few dimensions, shifted, and ordered along a Hilbert curve, each curve with
its own projection and shift.  Near vectors tend to lie near each other on at least one curve, so a query is
compared with a window of rows around its place on each.  How wide the windows must be is measured:
for a sample of queries the true neighbours are found by brute force, and the window is the width
that would have caught the wanted share of them.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import stored
from starmart.llm.vectors import matrix, nearest, unit, usable
from starmart.operators.numbering import number_rows

CURVES, DIMENSIONS, BITS = 4, 6, 9


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position of each row of non-negative integers on the Hilbert curve through their cube."""
    x = cells.T.astype(np.int64).copy()
    n, top = len(x), 1 << (bits - 1)
    q = top
    while q > 1:
        for i in range(n):
            high = (x[i] & q) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(high, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn, q = np.zeros(len(cells), np.int64), top
    while q > 1:
        turn ^= np.where((x[-1] & q) > 0, q - 1, 0)
        q >>= 1
    x ^= turn
    key = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> bit & 1)
    return key


def curve_keys(rows: np.ndarray) -> np.ndarray:
    """Keys of unit vectors on each curve, one column a curve."""
    rng = np.random.default_rng(23)
    keys = []
    for _ in range(CURVES):
        axes = rng.normal(size=(rows.shape[1], DIMENSIONS))
        axes /= np.sqrt((axes * axes).sum(axis=0))
        # A projection of unit vectors spreads by about one over the root of their length.
        place = rows @ axes * np.sqrt(rows.shape[1]) / 8 + 0.5 + rng.uniform(-0.1, 0.1, DIMENSIONS)
        keys.append(hilbert_keys(np.clip(place * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64), BITS))
    return np.stack(keys, axis=1)


def true_neighbours(rows: DataFrame, sample: DataFrame, k: int) -> DataFrame:
    """(query_id, vec_id) of the exact ``k`` nearest; ``sample`` must be small, each task holds it."""
    asked = sample.toArrow()
    ids, asked_rows = asked["vec_id"].to_numpy(), unit(matrix(asked["vector"]))

    def run(batches):
        for batch in batches:
            q, r, score = nearest(asked_rows, ids, unit(matrix(batch["vector"])), batch["vec_id"].to_numpy(), k)
            yield pa.RecordBatch.from_arrays([pa.array(q), pa.array(r), pa.array(score)], names=["query_id", "vec_id", "score"])

    return best(rows.mapInArrow(run, "query_id long, vec_id long, score double"), k)


def best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _windows(places: DataFrame, truth: DataFrame, count: int, recall: float) -> tuple[int, int]:
    """Number of curves and rows on either side that catch ``recall`` of the true neighbours with the least work."""
    near = truth.join(places.toDF("query_id", "query_places"), "query_id").join(places, "vec_id")
    apart = np.array([r[0] for r in near.select(F.zip_with("places", "query_places", lambda a, b: F.abs(a - b))).collect()]).reshape(-1, CURVES)
    if not len(apart):
        return 2, count
    widths = {c: int(np.quantile(apart[:, :c].min(axis=1), recall, method="higher")) for c in range(2, CURVES + 1)}
    curves = min(widths, key=lambda c: (c * widths[c], c))
    return curves, widths[curves]


def search(vectors: DataFrame, is_query: str, k: int = 5, recall: float = 0.98, sample: int = 200, block: int = 512) -> DataFrame:
    """The ``k`` nearest rows by cosine for every row for which ``is_query`` holds, itself left out.

    ``vectors`` has vec_id and embedding.  Returns (query_id, rank, vec_id, score), nearest first, ties to
    the smaller vec_id; scores are exact.  Vectors that are null, zero or hold a null or non-finite component take no
    part.  Every other row is searched; ``sample`` queries with the smallest hashes set the windows.

    Vectors are compared with those of their own length; each length is searched on its own.  Without a query there is no row.

    Windows are handled in blocks of ``block`` rows, a few thousand queries each, so the vectors around one
    crowded place spread over tasks.  Data without any structure need windows as wide as the table.
    """
    usable_rows = stored(usable(vectors).dropDuplicates(["vec_id"]).withColumn("length", F.size("vector")), "usable")
    lengths = [r[0] for r in usable_rows.where(is_query).select("length").distinct().collect()]
    found = [_search(usable_rows.where(F.col("length") == n).drop("length"), is_query, k, recall, sample, block) for n in lengths]
    return reduce(DataFrame.unionByName, found) if found else vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")


def _search(vectors: DataFrame, is_query: str, k: int, recall: float, sample: int, block: int) -> DataFrame:
    """:func:`search` among vectors of one length, of which at least one is a query."""
    def keys(batches):
        for batch in batches:
            found = curve_keys(unit(matrix(batch["vector"]))) if batch.num_rows else np.zeros((0, CURVES), np.int64)
            yield pa.RecordBatch.from_arrays([
                batch["vec_id"], batch["vector"], pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * CURVES), pa.array(found.ravel()))],
                names=["vec_id", "vector", "keys"])

    rows = stored(vectors.mapInArrow(keys, "vec_id long, vector array<double>, keys array<long>"), "vectors")
    count = rows.count()
    numbered = number_rows(rows.select(F.posexplode("keys").alias("curve", "key"), "vec_id"), [F.col("curve"), F.col("key"), F.col("vec_id")], "place", start=0)
    places = stored(
        numbered.groupBy("vec_id").agg(F.sort_array(F.collect_list(F.struct("curve", (F.col("place") - F.col("curve") * count).alias("place"))))["place"].alias("places")), "places")
    queries = rows.where(is_query)
    truth = true_neighbours(rows, queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample), k)
    curves, width = _windows(places, truth.select("query_id", "vec_id"), count, recall)

    placed = rows.select("vec_id", "vector").join(places, "vec_id").select("vec_id", "vector", F.posexplode(F.slice("places", 1, curves)).alias("curve", "place"))
    asked = placed.where(is_query)
    last = max(count - 1, 0) // block
    # Queries that meet in a block are dealt to parts of a few thousand.
    parts = max(1, -(-asked.count() * min(1, (2 * width + block) / max(count, 1)) // (curves * 4096)))
    part = F.pmod(F.xxhash64("vec_id"), F.lit(int(parts))).cast("int")
    around = F.sequence(F.greatest(F.floor((F.col("place") - width) / block), F.lit(0)), F.least(F.floor((F.col("place") + width) / block), F.lit(last)))
    asked = asked.select("vec_id", "vector", "curve", part.alias("part"), F.explode(around).alias("block"))
    held = placed.select("vec_id", "vector", "curve", F.explode(F.sequence(F.lit(0), F.lit(int(parts) - 1))).alias("part"), F.floor(F.col("place") / block).alias("block")
    ).toDF("vec_id", "vector", "curve", "part", "block")  # columns of its own, apart from the queries'

    def compare(queries: pa.Table, rows: pa.Table) -> pa.Table:
        if not queries.num_rows or not rows.num_rows:
            return schema.empty_table()
        found = nearest(unit(matrix(queries["vector"])), queries["vec_id"].to_numpy(), unit(matrix(rows["vector"])), rows["vec_id"].to_numpy(), k)
        return pa.table([pa.array(c) for c in found], schema=schema)

    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
    group = ["curve", "block", "part"]
    found = asked.groupBy(*group).cogroup(held.groupBy(*group)).applyInArrow(compare, "query_id long, vec_id long, score double")
    return best(found.distinct(), k).select("query_id", "rank", "vec_id", "score")
