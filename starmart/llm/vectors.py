"""Reading and comparing embedding vectors inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """(vec_id, vector) of the rows that a cosine is defined for.

    Left out are vectors that are null, all zero, or hold a null or non-finite component, and rows without a vec_id.
    Vectors of different lengths can't be compared with each other; callers keep them apart.
    """
    rows = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long").alias("vec_id"), F.col(column).cast("array<double>").alias("vector"))
    finite = "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x <> 0)"
    return rows.where(F.expr(f"coalesce({finite}, false)"))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(len(column), 1))


def unit(rows: np.ndarray) -> np.ndarray:
    scaled = rows / np.abs(rows).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b``; equal rows give equal results wherever they stand."""
    return np.clip((a * b).sum(axis=1), -1, 1)


def nearest(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, id, score) of the ``k`` rows nearest to each query but itself, ties to smaller ids."""
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for lo in range(0, len(queries), 512):
        some = queries[lo:lo + 512]
        rough = some @ rows.T
        rough[query_ids[lo:lo + 512, None] == ids] = -np.inf
        least = np.partition(rough, -k, axis=1)[:, -k] if k <= len(ids) else np.full(len(some), -2.0)
        # All that may tie with the last place after exact scoring.
        q, r = np.nonzero(rough >= np.maximum(least, -2)[:, None] - 1e-12)
        score = cosines(some[q], rows[r])
        order = np.lexsort((ids[r], -score, q))
        q, r, score = q[order], r[order], score[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        top = place < k
        found.append((query_ids[lo:lo + 512][q[top]], ids[r[top]], score[top]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))
