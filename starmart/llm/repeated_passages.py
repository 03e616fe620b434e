"""Passages that repeat across documents: 50 words in a row that an earlier document has too.

Every run of 50 words is compared, but not as a row of its own.  Of the first 20 positions of
such a run, the one whose next five words have the smallest hash is its minimiser, and the 31 words
from there on, which the run always contains, are its core.  The choice depends on the words
alone, so equal runs have equal cores.  Neighbouring runs mostly share theirs: a row holds a core
and the hashes of all runs around it, about ten.

The rows are sorted by core and doc_id, range partitioned so that a passage held by very many
documents spreads over tasks.  The first document with the same 50 words is where they come from.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import stored
from starmart.llm.text_hashing import chunks, grams, words

LENGTH, WINDOW, SEED = 50, 20, 5
CORE = LENGTH - WINDOW + 1
BLOCK_ROWS = 100_000
_CORES = "key long, id long, begin int, runs binary"
_PLACE_BITS = np.uint64(24)
_SECTION = 1 << 20  # positions searched at once, far fewer than the bits for them can tell apart
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def minimisers(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words of all runs of 50 words that lie in one text, and the minimiser of each."""
    seeds = grams(hashes, SEED)
    if len(hashes) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    core = np.empty(len(hashes) - LENGTH + 1, np.int64)
    for lo in range(0, len(core), _SECTION):
        some = seeds[lo:lo + _SECTION + WINDOW - 1]
        # The position in the low bits makes the first of equal seeds the smallest.
        low = (some >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(some), dtype=np.uint64)
        for step in (1, 2, 4, 8, WINDOW - 16):
            low = np.minimum(low[:-step], low[step:])
        part = core[lo:lo + _SECTION]
        part[:] = lo + (low[:len(part)] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    start = np.arange(len(core))
    start = start[start + LENGTH <= bounds[np.searchsorted(bounds, start, "right")]]
    return start, core[start]


def _cores(batches):
    """Cores of each text, with 32 bits of the hash of each run of 50 words around them."""
    for batch in batches:
        for lo, hi in chunks(batch["text"]):
            found = words(batch["text"].slice(lo, hi - lo))
            start, core = minimisers(found.hashes, found.bounds)
            if not len(start):
                continue
            first = np.flatnonzero(np.concatenate([[True], core[1:] != core[:-1]]))
            runs = (grams(found.hashes, LENGTH)[start] >> np.uint64(32)).astype(np.uint32)
            offsets = (np.append(first, len(start)) * 4).astype(np.int32)
            text = found.text[start[first]]
            yield pa.RecordBatch.from_arrays([
                pa.array(grams(found.hashes, CORE)[core[first]].view(np.int64)), batch["id"].slice(lo, hi - lo).take(pa.array(text)),
                pa.array((start[first] - found.bounds[text]).astype(np.int32)),
                pa.BinaryArray.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(runs)]),
            ], names=["key", "id", "begin", "runs"])


def _compare(batches):
    """Find the first document with the same 50 words, for sorted rows of cores.

    Rows with a ``source`` are spans of words that a document with a smaller id has too.  Rows with a ``run`` are
    50 words that are first here, of the cores at the ends of a task's range, which may go on in the next.
    """
    parts = [b for b in batches if b.num_rows]
    if not parts:
        return
    table = pa.Table.from_batches(parts)
    keys, ids, begins = (table[c].to_numpy() for c in ("key", "id", "begin"))
    column = table["runs"].cast(pa.large_binary()).combine_chunks()
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1] // 4
    hashes = np.frombuffer(column.buffers()[2], np.uint32)
    change = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
    edge = (keys == keys[0]) | (keys == keys[-1])
    rows = np.flatnonzero(edge | ~(change[:-1] & change[1:]))
    # Blocks of about as many rows; those of one core stay together.
    block = np.maximum.accumulate(np.where(change[:-1], np.arange(len(keys)), 0))[rows] // BLOCK_ROWS
    for part in np.split(rows, np.flatnonzero(np.diff(block)) + 1):
        count = offsets[part + 1] - offsets[part]
        row = np.repeat(part, count)
        step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        run = keys[row].view(np.uint64) + hashes[offsets[row] + step] * _SPREAD
        _, first, group = np.unique(run, return_index=True, return_inverse=True)
        own, begin = ids[row], begins[row] + step.astype(np.int32)
        source = own[first][group]
        later = source < own
        # Runs that start one word apart and have the same source are one span.
        joined = later[1:] & later[:-1] & (row[1:] == row[:-1]) & (source[1:] == source[:-1])
        lo, hi = np.flatnonzero(later & ~np.append(False, joined)), np.flatnonzero(later & ~np.append(joined, False))
        ends = np.flatnonzero(edge[row] & ~later)
        spans = pa.table({"id": own[lo], "begin": begin[lo], "end": begin[hi] + np.int32(LENGTH), "source": source[lo]})
        open_ = pa.table({"id": own[ends], "begin": begin[ends], "run": run[ends].view(np.int64)})
        whole = pa.concat_tables([spans, open_], promote_options="default").select(["id", "begin", "end", "source", "run"])
        yield from whole.combine_chunks().to_batches(max_chunksize=100_000)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Where documents repeat at least 50 words in a row of a document with a smaller doc_id.

    ``docs`` has an integer ``doc_id`` and a ``text``.  Returns one row for each document with such
    passages: (doc_id, passages, copied_from), the passages as ordered word ranges (begin, end)
    that don't overlap, and doc_ids that have their words, for any 50 in a row at least one.  Null and short
    texts have none, nor have rows without a doc_id; rows that repeat a doc_id are the same document.
    """
    rows = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("id"), "text")
    order = ["key", "id", "begin"]
    compared = stored(
        rows.mapInArrow(_cores, _CORES).repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(_compare, "id long, begin int, end int, source long, run long"),
        "passages",
    )
    # A core cut by range bounds has first documents in each part; the first of them all is the source of the others.
    cut = compared.where("run is not null").select("id", "begin", (F.col("begin") + LENGTH).alias("end"), "run")
    first = cut.groupBy("run").agg(F.min("id").alias("source"))
    cut = cut.join(first, "run").where("source < id").select("id", "begin", "end", "source")
    spans = compared.where("run is null").select("id", "begin", "end", "source").union(cut).distinct()
    return spans.groupBy("id").agg(
        F.sort_array(F.collect_set(F.struct("begin", "end"))).alias("found"), F.sort_array(F.collect_set("source")).alias("copied_from")
    ).select(F.col("id").alias("doc_id"), _merged("found").alias("passages"), "copied_from")


def _merged(column: str):
    """Join overlapping or touching ranges of a sorted array."""
    return F.expr(f"""
        aggregate({column}, cast(array() as array<struct<begin:int,end:int>>), (done, x) ->
            case when size(done) > 0 and element_at(done, -1).end >= x.begin
            then concat(slice(done, 1, size(done) - 1), array(named_struct('begin', element_at(done, -1).begin, 'end', greatest(element_at(done, -1).end, x.end))))
            else concat(done, array(x)) end)""")


def without_passages(texts: pa.Array, passages: pa.Array) -> list[str | None]:
    """The texts without the given word ranges; what remains keeps its white space."""
    out = []
    for text, ranges in zip(texts, passages, strict=True):
        if not ranges.is_valid:
            out.append(text.as_py())
            continue
        raw, found = text.as_py().encode(), words(pa.array([text.as_py()]))
        keep, done = [], 0
        for r in ranges.as_py():
            keep.append(raw[done:found.starts[r["begin"]]])
            done = found.starts[r["end"]] if r["end"] < len(found.starts) else len(raw)
        out.append(b"".join([*keep, raw[done:]]).decode())
    return out


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with each repeated passage left only in the document with the smallest doc_id.

    Documents that consist of such passages alone are dropped; all others keep their columns, with
    ``n_chars``, where there is one, counted anew.
    """
    def cut(batches):
        for batch in batches:
            at = batch.schema.get_field_index("text")
            left = pa.array(without_passages(batch["text"], batch["_passages"]), batch.schema.field(at).type)
            yield batch.set_column(at, "text", left).drop_columns(["_passages"])

    found = repeated_passages(docs).select("doc_id", F.col("passages").alias("_passages"))
    joined = docs.join(found, "doc_id", "left").select(*docs.columns, "_passages")
    touched = joined.withColumn("_touched", F.col("_passages").isNotNull())
    schema = docs.withColumn("_touched", F.lit(True)).schema
    out = touched.select(*docs.columns, "_touched", "_passages").mapInArrow(cut, schema).where("not _touched or text rlike '[^ \\\\t-\\\\r]'")
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_touched"), F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)
