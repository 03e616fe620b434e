"""Order and partitioning never change the results of the ordering operators."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.operators.dedup import keep_first
from starmart.operators.numbering import number_rows

ROW = st.tuples(
    st.one_of(st.none(), st.sampled_from(["a", "b", "B", "a "])),
    st.one_of(st.none(), st.integers(min_value=-3, max_value=3)),
    st.one_of(st.none(), st.sampled_from(["x", "y", ""])),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=40), st.integers(min_value=1, max_value=6))
def test_top_one_and_numbering_ignore_partitioning(spark, rows, parts):
    rows = rows + rows[: len(rows) // 3]  # exact copies
    df = spark.createDataFrame(rows, "k string, n int, v string")
    shuffled = df.repartition(parts, "v")
    order = [F.col("n").desc_nulls_last()]
    first = sorted(map(tuple, keep_first(df, ["k"], order).collect()), key=repr)
    again = sorted(map(tuple, keep_first(shuffled, ["k"], order).collect()), key=repr)
    assert first == again
    full = [F.col(c).asc_nulls_last() for c in ("k", "n", "v")]
    a = [tuple(r) for r in number_rows(df, full, "key").orderBy("key").collect()]
    b = [tuple(r) for r in number_rows(shuffled, full, "key", partitions=parts).orderBy("key").collect()]
    assert a == b
    assert [r[0] for r in a] == list(range(1, len(rows) + 1))
