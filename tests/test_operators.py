"""Generic operators: top-1 per group, gap-free numbering, connected components, store."""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from starmart.operators import numbering
from starmart.operators.dedup import keep_first
from starmart.operators.graph import connected_components
from starmart.operators.numbering import number_rows
from starmart.sources.store import read_table, rewrite_table, write_load, write_table


def _skewed(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if i % 3 == 0 else (None if i % 17 == 0 else f"k{rnd.randrange(50)}")
        rows.append((key, rnd.randrange(20) if i % 11 else None, f"v{rnd.randrange(5)}"))
    return spark.createDataFrame(rows, "k string, n int, v string"), rows


def test_keep_first_is_top_one_with_full_tie_break(spark):
    df, rows = _skewed(spark)
    got = {r.k: (r.n, r.v) for r in keep_first(df, ["k"], [F.col("n").desc_nulls_last()]).collect()}
    def rank(t):
        return (0 if t[0] is not None else 1, -(t[0] or 0), t[1])

    want = {}
    for k, n, v in rows:
        best = want.get(k)
        cand = (n, v)
        if best is None or rank(cand) < rank(best):
            want[k] = cand
    assert got == want


@pytest.mark.parametrize("partitions", [1, 5, None])
def test_number_rows_is_gap_free_and_ordered(spark, partitions):
    df, rows = _skewed(spark)
    df = df.repartition(7)
    order = [F.col("k").asc_nulls_last(), F.col("n").asc_nulls_last(), F.col("v").asc_nulls_last()]
    got = number_rows(df, order, "key", partitions=partitions).orderBy("key").collect()
    assert [r.key for r in got] == list(range(1, len(rows) + 1))

    def sort_key(t):
        return tuple((x is None, x) for x in t)
    assert [(r.k, r.n, r.v) for r in got] == sorted(rows, key=sort_key)


def test_number_rows_start_offset(spark):
    df = spark.range(10).withColumnRenamed("id", "x")
    got = [r.key for r in number_rows(df, [F.col("x").asc()], "key", start=101).orderBy("key").collect()]
    assert got == list(range(101, 111))


def test_connected_components_against_union_find(spark):
    rnd = random.Random(3)
    # Made-up ids and addresses; address "shared" links a third of the ids.
    pairs = [(f"u{i}", "shared" if i % 3 == 0 else (f"e{rnd.randrange(80)}" if i % 5 else None)) for i in range(300)]
    pairs += [(f"u{i}", f"e{i % 40}") for i in range(0, 300, 7)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_value = {}
    for item, value in pairs:
        find(item)
        if value is not None:
            by_value.setdefault(value, []).append(item)
    for items in by_value.values():
        for other in items[1:]:
            a, b = find(items[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for item in parent:
        members.setdefault(find(item), set()).add(item)
    want = {item: (min(members[find(item)]), len(members[find(item)])) for item in parent}
    df = spark.createDataFrame(pairs, "item string, value string")
    got = {r.item: (r.component, r.component_size) for r in connected_components(df, "item", "value").collect()}
    assert got == want


def test_loads_replace_their_own_rows_only(spark):
    table, schema = f"{tempfile.mkdtemp(prefix='store-test-')}/t", spark.range(1).schema

    def ids():
        return sorted(r.id for r in read_table(spark, table, schema).collect())

    write_table(spark.range(3), table)
    for _ in range(2):
        write_load(spark.range(3, 5), table, "b1")
    assert ids() == [0, 1, 2, 3, 4]
    both = read_table(spark, table, schema, with_load=True)
    rewrite_table(both.where("load = 'b1'").withColumn("id", F.col("id") + 10), table, ["b1"])
    assert ids() == [0, 1, 2, 13, 14]
    both = read_table(spark, table, schema, with_load=True)
    rewrite_table(both.where("load = 'b1' and id < 0"), table, ["b1"])
    assert ids() == [0, 1, 2]
    write_table(spark.range(0), table)
    assert ids() == []


def test_number_rows_spreads_a_huge_group_of_copies(spark, monkeypatch):
    monkeypatch.setattr(numbering, "_COPIES_AT_ONCE", 1000)
    copies = spark.range(4000).select(F.lit("same").alias("v"))
    others = spark.range(2000).select(F.col("id").cast("string").alias("v"))
    df = copies.unionByName(others)
    numbered = number_rows(df, [F.col("v").asc()], "key", partitions=8)
    got = numbered.orderBy("key").collect()
    assert [r.key for r in got] == list(range(1, 6001))
    assert [r.v for r in got] == sorted(["same"] * 4000 + [str(i) for i in range(2000)])


def test_number_rows_of_stored_files_without_counting_copies(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(numbering, "_told_apart", None)
    spark.range(6000).select(F.when(F.col("id") < 4000, "same").otherwise(F.col("id").cast("string")).alias("v")).write.parquet(f"{tmp_path}/rows")
    numbered = number_rows(spark.read.parquet(f"{tmp_path}/rows"), [F.col("v").asc()], "key", partitions=8, from_files=True)
    got = numbered.orderBy("key").collect()
    assert [r.key for r in got] == list(range(1, 6001))
    assert [r.v for r in got] == sorted(["same"] * 4000 + [str(i) for i in range(4000, 6000)])


def test_connected_components_settle_a_long_chain(spark):
    # Made-up chain: item i shares value v(i) with item i + 1, so the chain has 200 links.
    pairs = [(f"i{i:04d}", f"v{i}") for i in range(201)] + [(f"i{i + 1:04d}", f"v{i}") for i in range(200)]
    df = spark.createDataFrame(pairs, "item string, value string")
    got = {(r.component, r.component_size) for r in connected_components(df, "item", "value").collect()}
    assert got == {("i0000", 201)}
