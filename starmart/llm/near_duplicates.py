"""Near-duplicate documents by weighted Jaccard similarity of their word shingles.

Each text is the multiset of its runs of five words.  BagMinHash signatures estimate the
similarity of such multisets: every shingle starts Poisson processes whose points carry a
time and a signature component, and each component keeps its earliest point.  The copies of
a repeated shingle are grouped into intervals [0, 1), [1, 2), [2, 4), [4, 8), ...; one process
serves a whole interval, its points fall on single copies, and points beyond the shingle's
count are ignored.  Two texts agree in a component with the probability of their weighted
Jaccard similarity.

Texts that agree in a whole band of components are compared exactly.  To keep that linear
in large groups, each text is first compared with the best connected member of each of its
buckets.  Buckets that still hold several components after that are compared in blocks of
bounded size, each within a task that returns no more links than it has texts.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import components
from starmart.llm.tables import stored
from starmart.llm.text_hashing import Words, chunks, mix, shingles, words

BANDS, ROWS = 24, 5
SIZE = BANDS * ROWS
#: Text of one block of a bucket; two blocks are compared in one task.
BLOCK_BYTES = 1 << 20
_RARE, _COLUMNS = 16, 2048
_LOW48 = np.uint64((1 << 48) - 1)


def multisets(found: Words, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text index << 48 | shingle hash) keys in order, and how often each occurs."""
    hashes, text = shingles(found, shingle)
    keys = np.sort((text.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16)))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.diff(np.append(first, len(keys)))


def bag_minhash(keys: np.ndarray, counts: np.ndarray, texts: int, size: int = SIZE) -> np.ndarray:
    """Earliest point of each signature component, per text; infinite for an empty multiset."""
    text = (keys >> np.uint64(48)).astype(np.int64)
    weight = np.bincount(text, counts, texts)
    best = np.full(texts * size, np.inf)
    unfilled, horizon = weight > 0, size * (math.log(size) + 4)
    while unfilled.any():
        # Points after the horizon can't matter to a text whose components all have earlier ones.
        until = np.where(unfilled, horizon / np.maximum(weight, 1), -1.0)
        first, width, level = 0, 1, 1
        while len(some := np.flatnonzero((counts > first) & unfilled[text])):
            seed = mix((keys[some] & _LOW48) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(level))
            _points(best, size, seed, until[text[some]], text[some] * size, counts[some] - first, width)
            first, width, level = first + width, first + width, level + 1
        unfilled &= np.isinf(best.reshape(texts, size)).any(axis=1)
        horizon *= 2
    return best.reshape(texts, size)


def _points(best: np.ndarray, size: int, seed: np.ndarray, until: np.ndarray, base: np.ndarray, copies: np.ndarray, width: int) -> None:
    """Run one interval's Poisson processes, ``width`` copies wide, of which ``copies`` exist."""
    time, step = np.zeros(len(seed)), 0
    while len(seed):
        # The fewer processes are left, the more points of each are drawn at once.
        steps = range(step + 1, step + 1 + max(1, (1 << 14) // len(seed)))
        step = steps[-1]
        draw = mix(seed[:, None] + np.array([k * 0xD1342543DE82EF95 % 2**64 for k in steps], np.uint64))
        gap = -np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / width
        gap[:, 0] += time
        times = np.cumsum(gap, axis=1)
        row, column = np.nonzero(times <= until[:, None])
        spot = mix(draw[row, column])
        at = base[row] + ((spot >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        if width > 1:
            real = ((spot & np.uint64(0xFFFFFFFF)) * np.uint64(width) >> np.uint64(32)).astype(np.int64) < copies[row]
            at, row, column = at[real], row[real], column[real]
        np.minimum.at(best, at, times[row, column])
        on = times[:, -1] <= until
        seed, time, until, base, copies = seed[on], times[on, -1], until[on], base[on], copies[on]


def _signatures(shingle: int):
    def run(batches):
        for batch in batches:
            for lo, hi in chunks(batch["text"], 1 << 20):
                part = batch.slice(lo, hi - lo)
                found = words(part["text"])
                best = bag_minhash(*multisets(found, shingle), hi - lo)
                some = np.flatnonzero(np.diff(found.bounds) > 0)
                # A point is told by its time; single precision hides last-bit differences between processors.
                lanes = (mix(best[some].astype(np.float32).view(np.uint32).astype(np.uint64)) >> np.uint64(50)).astype(np.uint16)
                band = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(some), BANDS)).copy()
                for r in range(ROWS):
                    band = mix(band * np.uint64(0x9E3779B97F4A7C15) + lanes[:, r::ROWS])
                yield pa.RecordBatch.from_arrays([
                    part["id"].take(pa.array(some)), part["digest"].take(pa.array(some)),
                    pa.FixedSizeListArray.from_arrays(pa.array(band.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64())),
                ], names=["id", "digest", "bands"])
    return run


def similarities(left: pa.Array, right: pa.Array, shingle: int) -> np.ndarray:
    """Weighted Jaccard similarity of the shingle multisets of two columns' texts, row by row."""
    (a, na), (b, nb) = multisets(words(left), shingle), multisets(words(right), shingle)
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    row = lambda keys: (keys >> np.uint64(48)).astype(np.int64)
    shared = np.bincount(row(a[i]), np.minimum(na[i], nb[j]), len(left))
    total = np.bincount(row(a), na, len(left)) + np.bincount(row(b), nb, len(left)) - shared
    return shared / np.maximum(total, 1)


def verified(pairs: DataFrame, texts: DataFrame, threshold: float, shingle: int) -> DataFrame:
    """The pairs (a, b) whose texts are at least ``threshold`` alike."""
    def run(batches):
        for batch in batches:
            for lo, hi in chunks(batch["text_a"]):
                part = batch.slice(lo, hi - lo)
                alike = np.flatnonzero(similarities(part["text_a"], part["text_b"], shingle) >= threshold - 1e-12)
                yield part.select(["a", "b"]).take(pa.array(alike))

    a, b = texts.toDF("a", "text_a"), texts.toDF("b", "text_b")
    return pairs.select("a", "b").join(b, "b").join(a, "a").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def links_within(texts: pa.Array, threshold: float, shingle: int) -> np.ndarray:
    """For each text, the first one it is linked with, directly or through others of the same column."""
    keys, counts = multisets(words(texts), shingle)
    # The k-th copy of a shingle is an element of its own, so sizes of plain intersections are sums of minima.
    copy = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    text = np.repeat((keys >> np.uint64(48)).astype(np.int64), counts)
    element = mix(np.repeat(keys & _LOW48, counts) + (copy.astype(np.uint64) << np.uint64(48)))
    order = np.argsort(element, kind="stable")
    element, text = element[order], text[order]
    n, size = len(texts), np.bincount(text, minlength=len(texts))
    first = np.flatnonzero(np.concatenate([[True], element[1:] != element[:-1]])) if len(element) else np.zeros(0, np.int64)
    held = np.diff(np.append(first, len(element)))

    # Elements of few texts are counted pair by pair, the others by a product of incidence matrices.
    rare = np.repeat(held <= _RARE, held)
    few, owner = element[rare], text[rare]
    shared = np.zeros(n * n, np.float32)
    for step in range(1, min(_RARE, len(few))):
        same = np.flatnonzero(few[step:] == few[:-step])
        shared += np.bincount(owner[same] * n + owner[same + step], minlength=n * n).astype(np.float32)
    shared = shared.reshape(n, n)
    shared += shared.T
    column, owner = np.repeat(np.cumsum(held > _RARE) - 1, held)[~rare], text[~rare]
    for lo in range(0, int((held > _RARE).sum()), _COLUMNS):
        i, j = np.searchsorted(column, [lo, lo + _COLUMNS])
        holds = np.zeros((n, _COLUMNS), np.float32)
        holds[owner[i:j], column[i:j] - lo] = 1
        shared += holds @ holds.T

    alike = shared >= (threshold - 1e-9) * np.maximum(size[:, None] + size[None, :] - shared, 1)
    np.fill_diagonal(alike, True)
    a, b = np.nonzero(alike)
    label = np.arange(n)
    while True:
        lower = label.copy()
        np.minimum.at(lower, a, label[b])
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _linked(threshold: float, shingle: int):
    def run(block: pa.Table) -> pa.Table:
        ids, texts = block["id"].combine_chunks(), block["text"].combine_chunks()
        label = links_within(texts, threshold, shingle)
        own = np.flatnonzero(label != np.arange(len(label)))
        return pa.table({"a": ids.take(pa.array(own)), "b": ids.take(pa.array(label[own]))})
    return run


def _blocks(keyed: DataFrame, label: DataFrame, texts: DataFrame) -> DataFrame:
    """Texts of the buckets that still hold several components, in pairs of blocks (key, x, y).

    The members outside a bucket's largest component are compared with all members, those
    inside it aren't compared with each other.  Both kinds are dealt into blocks of bounded
    size, and every block of the first kind meets every other block once.
    """
    weighed = texts.select("id", (F.octet_length("text") + 1000).alias("weight"))
    members = keyed.join(label, "id", "left").join(weighed, "id").select("key", "id", "weight", F.coalesce("component", "id").alias("component"))
    parts = members.groupBy("key", "component").agg(F.sum("weight").alias("weight"))
    buckets = parts.groupBy("key").agg(
        F.count(F.lit(1)).alias("parts"), F.sum("weight").alias("all"), F.max(F.struct("weight", "component")).alias("largest")
    ).where("parts > 1").select(
        "key", F.col("largest.component").alias("main"),
        F.ceil((F.col("all") - F.col("largest.weight")) / BLOCK_BYTES).cast("int").alias("others"),
        F.ceil(F.col("largest.weight") / BLOCK_BYTES).cast("int").alias("mains"),
    )
    inside = F.col("component") == F.col("main")
    dealt = members.join(buckets, "key").select(
        "key", "id", "others", "mains", inside.alias("inside"),
        F.when(inside, F.col("others") + F.pmod(F.xxhash64("id"), "mains")).otherwise(F.pmod(F.xxhash64("id"), "others")).cast("int").alias("block"),
    )
    last = F.when(F.col("inside"), F.col("others")).otherwise(F.col("others") + F.col("mains")) - 1
    met = dealt.select("key", "id", "block", F.explode(F.sequence(F.lit(0), last)).alias("other")).where("block <> other")
    return met.select("key", "id", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y")).join(texts, "id")


def near_duplicate_groups(docs: DataFrame, threshold: float = 0.8, shingle: int = 5) -> DataFrame:
    """Group documents whose texts are near duplicates, directly or through others.

    ``docs`` has an integer ``doc_id`` and a ``text``.  Returns one row per document:
    (doc_id, group_id, kept), where ``group_id`` is the smallest doc_id of the group and
    ``kept`` marks that document.  Exact copies are one text throughout, so a text repeated in
    a third of all rows costs one comparison.  A text of fewer than five words is one shingle.
    Texts that are null or hold no word are alike to nothing: each is its own group.  Rows that
    repeat a doc_id are one document; rows without one are left out.
    """
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), "text")
    signed = stored(
        rows.withColumn("digest", F.unhex(F.md5("text"))).mapInArrow(_signatures(shingle), "id long, digest binary, bands array<long>"),
        "signatures",
    )
    copies = stored(signed.join(signed.groupBy("digest").agg(F.min("id").alias("text_id")), "digest").select("id", "text_id"), "copies")
    distinct = signed.join(copies.where("id = text_id").select("id").distinct(), "id", "left_semi")
    keyed = distinct.select("id", F.explode("bands").alias("key")).distinct()
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    keyed = stored(keyed.join(shared, "key"), "buckets")
    reach = keyed.groupBy("id").agg(F.sum("members").alias("reach"))
    leaders = keyed.join(reach, "id").groupBy("key").agg(F.max(F.struct("reach", "id"))["id"].alias("b"))
    pairs = stored(keyed.join(leaders, "key").where("id <> b").select(F.col("id").alias("a"), "b").distinct(), "pairs")
    # Only texts that share a bucket are ever compared; they are picked once, by a join that works at every size.
    texts = stored(rows.join(keyed.select("id").distinct().hint("merge"), "id", "left_semi"), "texts")
    links = stored(verified(pairs, _needed(texts, pairs), threshold, shingle), "links")

    apart = _blocks(keyed, components(links).toDF("id", "component"), texts)
    links = links.union(apart.groupBy("key", "x", "y").applyInArrow(_linked(threshold, shingle), "a long, b long"))

    label = components(links).toDF("text_id", "component")
    grouped = copies.join(label, "text_id", "left").groupBy("id").agg(F.min(F.coalesce("component", "text_id")).alias("group_id"))
    ids = rows.select("id").distinct()
    return ids.join(grouped, "id", "left").select(
        F.col("id").alias("doc_id"), F.coalesce("group_id", "id").alias("group_id"), (F.coalesce("group_id", "id") == F.col("id")).alias("kept")
    )


def _needed(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select(F.col("b").alias("id"))).distinct()
    return texts.join(ids, "id", "left_semi")


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` without the rows whose text is a near duplicate of a kept document's text."""
    gone = near_duplicate_groups(docs, threshold).where("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
