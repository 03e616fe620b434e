"""Near-duplicate vectors, found with a hierarchical navigable small-world graph.

The graph holds landmarks, a sample of the vectors.  It links each to near ones, with a sparser graph over a part of them on top of
each layer; a search goes down through the layers and then keeps a beam of the nearest seen so far.  Every vector looks for the few
landmarks nearest to it.  Duplicates find the same ones, so only vectors that share a landmark are compared, exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import components
from starmart.llm.tables import stored
from starmart.llm.vectors import cosines, matrix, unit, usable

LINKS, FANOUT, BATCH = 16, 16, 512

# A landmark for about so many vectors, at most so many in all, and how many of them each vector looks for.
ROWS_A_LANDMARK, MOST_LANDMARKS, LANDMARKS_EACH = 128, 4096, 8
# Landmarks that are closer to each other than this would part a dense group.
CLOSE = 0.8


class SmallWorld:
    """A layered graph over unit vectors, whose first rows form the upper layers."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows.astype(np.float32)
        sizes = [len(rows)]
        while sizes[-1] > 4 * FANOUT:
            sizes.append(sizes[-1] // FANOUT)
        self.layers = [np.full((n, 2 * LINKS), -1, np.int32) for n in sizes]
        for level in range(len(sizes) - 1, -1, -1):
            self._build(level)

    def _build(self, level: int) -> None:
        """Insert a layer's vectors in growing batches, each found its neighbours among those before it."""
        graph, done = self.layers[level], 0
        while done < len(graph):
            new = np.arange(done, min(len(graph), max(2 * done, 4 * FANOUT), done + BATCH))
            own = self.rows[new] @ self.rows[new].T
            np.fill_diagonal(own, -np.inf)
            near = np.argsort(-own, axis=1)[:, :LINKS]
            ids, score = new[near], np.take_along_axis(own, near, axis=1)
            if done:
                old, old_score = self._beam(level, self.rows[new], self._entry(level, self.rows[new], done), 3 * LINKS)
                ids, score = np.concatenate([old, ids], axis=1), np.concatenate([old_score, score], axis=1)
            self._link(graph, new, ids, score)
            done += len(new)

    def _link(self, graph: np.ndarray, new: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        """Link new vectors with varied near ones, and those back with them."""
        graph[new, :LINKS] = self._varied(ids, score, LINKS)
        source, slot = np.nonzero(graph[new, :LINKS] >= 0)
        back = np.stack([graph[new[source], slot], new[source]], axis=1)
        back = back[np.argsort(back[:, 0], kind="stable")]
        target, first, count = np.unique(back[:, 0], return_index=True, return_counts=True)
        width = int(count.max(initial=0))
        added = np.full((len(target), width), -1, np.int64)
        added[np.repeat(np.arange(len(target)), count), np.arange(len(back)) - np.repeat(first, count)] = back[:, 1]
        both = np.concatenate([graph[target], added], axis=1)
        score = np.where(both >= 0, np.einsum("nmd,nd->nm", self.rows[both], self.rows[target]), -np.inf)
        graph[target] = self._varied(both, score, 2 * LINKS)

    def _varied(self, ids: np.ndarray, score: np.ndarray, most: int) -> np.ndarray:
        """The nearest candidates, those first that aren't nearer to a chosen one than to the vector itself."""
        order = np.argsort(-score, axis=1, kind="stable")[:, :3 * LINKS]
        ids, score = np.take_along_axis(ids, order, axis=1), np.take_along_axis(score, order, axis=1)
        rows = self.rows[ids]
        between = np.einsum("nmd,nkd->nmk", rows, rows)
        apart = np.zeros(ids.shape, bool)
        for i in range(ids.shape[1]):
            apart[:, i] = ~((between[:, i, :i] > score[:, i, None]) & apart[:, :i]).any(axis=1)
        valid = np.isfinite(score)
        rank = np.argsort(np.where(valid, np.where(apart, 0, 1), 2), axis=1, kind="stable")[:, :most]
        chosen = np.where(np.take_along_axis(valid, rank, axis=1), np.take_along_axis(ids, rank, axis=1), -1)
        return np.pad(chosen, ((0, 0), (0, most - chosen.shape[1])), constant_values=-1)

    def _entry(self, level: int, queries: np.ndarray, known: int) -> np.ndarray:
        """Where to enter a layer: the best few found in the layers above it."""
        top = len(self.layers) - 1
        first = np.tile(np.arange(min(4, known)), (len(queries), 1))
        if level == top:
            return first
        for above in range(top, level, -1):
            first = self._beam(above, queries, first, 8)[0][:, :4]
        return np.where((first >= 0) & (first < known), first, 0)

    def _beam(self, level: int, queries: np.ndarray, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest vectors that a walk from ``entry`` meets, for all queries at once."""
        graph, n = self.layers[level], len(queries)
        seen = np.zeros((n, len(graph)), bool)
        ids = np.full((n, width), -1, np.int64)
        score = np.full((n, width), -np.inf, np.float32)
        open_ = np.zeros((n, width), bool)
        live, found = np.arange(n), entry
        while len(live):
            found = np.sort(found, axis=1)
            fresh = (found >= 0) & ~seen[live[:, None], found]
            fresh[:, 1:] &= found[:, 1:] != found[:, :-1]
            row, slot = np.nonzero(fresh)
            seen[live[row], found[row, slot]] = True
            near = np.full(found.shape, -np.inf, np.float32)
            near[row, slot] = np.einsum("nd,nd->n", self.rows[found[row, slot]], queries[live[row]])
            every = np.concatenate([score[live], near], axis=1)
            keep = np.argpartition(-every, width - 1, axis=1)[:, :width]
            take = lambda x, y, keep=keep: np.take_along_axis(np.concatenate([x, y], axis=1), keep, axis=1)
            score[live], ids[live] = np.take_along_axis(every, keep, axis=1), take(ids[live], found)
            open_[live] = take(open_[live], fresh)
            todo = np.where(open_[live], score[live], -np.inf)
            step = min(4, width)
            pick = np.argpartition(-todo, step - 1, axis=1)[:, :step]
            worth = np.isfinite(np.take_along_axis(todo, pick, axis=1))
            open_[live[:, None], pick] = False
            on = worth.any(axis=1)
            live, pick, worth = live[on], pick[on], worth[on]
            found = np.where(worth[:, :, None], graph[ids[live[:, None], pick]], -1).reshape(len(live), step * graph.shape[1]).astype(np.int64)
        order = np.argsort(-score, axis=1, kind="stable")
        return np.take_along_axis(ids, order, axis=1), np.take_along_axis(score, order, axis=1)

    def nearest(self, queries: np.ndarray, k: int) -> np.ndarray:
        """About the ``k`` nearest rows of each query, -1 where there are fewer."""
        queries, width = queries.astype(np.float32), min(4 * k, len(self.rows))
        found = [self._beam(0, some, self._entry(0, some, len(self.rows)), width)[0][:, :k] for some in np.split(queries, range(BATCH, len(queries), BATCH))]
        return np.concatenate(found)


def landmark_graph(sample: np.ndarray, threshold: float, recall: float = 0.995) -> SmallWorld:
    """A graph over as many of the ``sample`` as leave duplicates together.

    A fifth of the sample is kept apart for an audit: each of these gets a partner made at just the threshold.  While too many of
    them share no landmark with it, there are too many landmarks.
    """
    sample, fifth = unit(sample), np.arange(len(sample)) % 5 == 4
    rows, asked = sample[~fifth], sample[fifth]
    close = [(np.tril(rows[lo:lo + BATCH] @ rows.T, lo - 1) >= CLOSE).any(axis=1) for lo in range(0, len(rows), BATCH)]
    rows = rows[~np.concatenate(close)]
    aside = np.random.default_rng(0).normal(size=asked.shape)
    aside -= (aside * asked).sum(axis=1, keepdims=True) * asked
    partner = threshold * asked + np.sqrt(1 - threshold**2) * aside / np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    while True:
        world = SmallWorld(rows)
        if len(rows) <= LANDMARKS_EACH or _shared(world.nearest(asked, LANDMARKS_EACH), world.nearest(partner, LANDMARKS_EACH)).any(axis=(1, 2)).mean() >= recall:
            return world
        rows = rows[:max(len(rows) // 2, LANDMARKS_EACH)]


def _shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a[:, :, None] == b[:, None, :]) & (a[:, :, None] >= 0)


def _lowest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest number linked to each of 0..n-1 through the pairs."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95, part_rows: int = 8192) -> DataFrame:
    """Group vectors linked by a cosine of at least ``threshold``, directly or through others.

    ``vectors`` has vec_id and embedding.  Returns (vec_id, n_links, component_id, kept): how many other vectors are
    linked directly, the smallest vec_id of the group, and whether that is the row's own.  Equal vectors are one
    node that counts as many.  Vectors that are null, zero or hold a null or non-finite component link with nothing.
    Rows that repeat a vec_id are one vector; rows without one are left out.

    Vectors are compared with those of their own length.

    The vectors of a landmark are dealt to parts of about ``part_rows``, and a task compares two parts.  Of the links that it finds it
    returns each vector's count and one link per vector that keeps groups together, never all pairs.
    """
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = usable(vectors).dropDuplicates(["vec_id"])
    grouped = rows.groupBy("vector").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    copies = stored(grouped.repartition(tasks, "node"), "nodes")
    one_in = max(ROWS_A_LANDMARK, -(-copies.count() // MOST_LANDMARKS))
    sample = copies.where(F.pmod(F.xxhash64("node", F.lit(1)), F.lit(one_in)) == 0).select("vector", F.size("vector").alias("length")).orderBy("length", F.xxhash64("vector")).toArrow()
    lengths = sample["length"].to_numpy()
    graphs = {int(n): landmark_graph(matrix(sample["vector"].filter(pa.array(lengths == n))), threshold) for n in np.unique(lengths)}

    def route(batches):
        for batch in batches:
            sizes = pc.list_value_length(batch["vector"]).to_numpy(zero_copy_only=False)
            for n in np.unique(sizes):
                some = batch.filter(pa.array(sizes == n))
                near = graphs[n].nearest(unit(matrix(some["vector"])), LANDMARKS_EACH) if n in graphs else np.zeros((len(some), 1), int)
                marks = pa.array([m[m >= 0] for m in near.astype(np.int32)], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*(some[c] for c in ("node", "copies", "vector")), marks], ["node", "copies", "vector", "marks"])

    routed = stored(copies.select("node", "copies", "vector").mapInArrow(route, "node long, copies long, vector array<double>, marks array<int>"), "routed")
    marked = routed.select("*", F.size("vector").alias("length"), F.explode("marks").alias("mark"))
    parts = marked.groupBy("length", "mark").agg(F.ceil(F.count(F.lit(1)) / part_rows).cast("int").alias("parts"))
    own = marked.join(F.broadcast(parts), ["length", "mark"]).withColumn("part", F.pmod(F.xxhash64("node", F.lit(2)), F.col("parts")).cast("int"))
    pairs = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "length", "mark", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second"), "part", "node", "copies", "vector", "marks")
    keys = ["length", "mark", "first", "second"]

    def compare(table: pa.Table) -> pa.Table:
        mark, first, second = (table[c][0].as_py() for c in keys[1:])
        units, part, copied = unit(matrix(table["vector"])), table["part"].to_numpy(), table["copies"].to_numpy()
        marks = np.array([m + [-1] * (LANDMARKS_EACH - len(m)) for m in table["marks"].to_pylist()])
        rough, left, right = units.astype(np.float32), np.flatnonzero(part == first), np.flatnonzero(part == second)
        n_links, group, at_once = np.zeros(len(units), np.int64), np.arange(len(units)), max(1, 6_400_000 // units.shape[1])
        for lo in range(0, len(left), BATCH):
            a, b = np.nonzero(rough[left[lo:lo + BATCH]] @ rough[right].T >= threshold - 1e-5)
            a, b = left[lo:lo + BATCH][a], right[b]
            if first == second:
                a, b = a[a < b], b[a < b]
            for at in range(0, len(a), at_once):
                x, y = a[at:at + at_once], b[at:at + at_once]
                # A pair that shares several landmarks counts at the first of them.
                earlier = (_shared(marks[x], marks[y]) & (marks[x] < mark)[:, :, None]).any(axis=(1, 2))
                linked = ~earlier & (cosines(units[x], units[y]) >= threshold)
                x, y = x[linked], y[linked]
                np.add.at(n_links, x, copied[y])
                np.add.at(n_links, y, copied[x])
                if len(x):
                    group = _lowest(np.concatenate([x, np.arange(len(group))]), np.concatenate([y, group]), len(group))
        known, nodes = n_links > 0, table["node"].to_numpy()
        return pa.table({"node": nodes[known], "linked": nodes[group[known]], "n_links": n_links[known]})

    found = stored(pairs.repartition(tasks, *keys).groupBy(*keys).applyInArrow(compare, "node long, linked long, n_links long"), "links")
    groups = components(found.select(F.col("node").alias("a"), F.col("linked").alias("b"))).toDF("node", "component_id")
    linked = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    told = copies.join(linked, "node", "left").join(groups, "node", "left").select(
        "vector", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "node").alias("component_id"))
    ids = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long").alias("vec_id")).distinct()
    return ids.join(rows.join(told, "vector").drop("vector"), "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))
