"""Loads: laws of the stored warehouse, reruns, incremental batches and upserts."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.functions import mdy_date
from starmart.plans import loads
from starmart.sources.readers import read_feeds, read_raw, union_feeds
from tests.conftest import data, rows


@pytest.fixture(scope="module")
def raw(spark):
    src = data("odd")
    return read_raw(spark, src, "users"), read_raw(spark, src, "campaigns"), read_feeds(spark, src)


def _tables(spark, warehouse):
    return {t: rows(loads.stored(spark, warehouse, t).collect()) for t in loads.WAREHOUSE_TABLES}


def test_build_twice_gives_equal_tables_and_accounts_for_every_event(spark, raw):
    users, campaigns, feeds = raw
    warehouse = tempfile.mkdtemp(prefix="warehouse-")
    first = {r.table_name: r.row_count for r in loads.build_warehouse(users, campaigns, feeds, warehouse).collect()}
    before = _tables(spark, warehouse)
    loads.build_warehouse(users, campaigns, feeds, warehouse)
    assert _tables(spark, warehouse) == before
    events = union_feeds(feeds).count()
    assert first["fact_events"] + first["rejected_events"] == events
    keys = [r.fact_key for r in loads.stored(spark, warehouse, "fact_events").select("fact_key").collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))


def test_fact_does_not_depend_on_input_partitioning(spark, raw):
    users, campaigns, feeds = raw
    shuffled = {k: v.repartition(3, "user_name") for k, v in feeds.items()}
    a = tempfile.mkdtemp(prefix="warehouse-")
    b = tempfile.mkdtemp(prefix="warehouse-")
    loads.build_warehouse(users, campaigns, feeds, a)
    loads.build_warehouse(users.repartition(5), campaigns.repartition(2), shuffled, b)
    assert _tables(spark, a) == _tables(spark, b)


def test_incremental_batches_equal_a_full_load(spark, raw):
    users, campaigns, feeds = raw
    events = union_feeds(feeds)
    early = mdy_date("campaign_date") < F.lit("2024-07-01").cast("date")
    first, second = events.where(early), events.where(~F.coalesce(early, F.lit(False)))
    warehouse = tempfile.mkdtemp(prefix="incremental-")
    loads.load_user_dimensions(users, warehouse)
    loads.load_campaign_dimensions(campaigns, warehouse)
    loads.append_event_batch(first, users, campaigns, warehouse, "b1")
    n1 = loads.stored(spark, warehouse, "fact_events").count()
    loads.append_event_batch(second, users, campaigns, warehouse, "b2")
    loads.append_event_batch(second, users, campaigns, warehouse, "b2")
    fact = loads.stored(spark, warehouse, "fact_events")
    full = jobs.fact_events(spark, data("odd"))
    assert rows(fact.drop("fact_key").collect()) == rows(full.drop("fact_key").collect())
    keys = sorted(r.fact_key for r in fact.select("fact_key").collect())
    assert keys == list(range(1, len(keys) + 1))
    batch1 = fact.where(F.col("fact_key") <= n1).drop("fact_key")
    one = tempfile.mkdtemp(prefix="batch1-")
    loads.load_user_dimensions(users, one)
    loads.load_campaign_dimensions(campaigns, one)
    loads.load_event_fact(first, users, campaigns, one)
    assert rows(batch1.collect()) == rows(loads.stored(spark, one, "fact_events").drop("fact_key").collect())


def test_upsert_equals_rebuild_and_is_idempotent(spark, raw):
    users = raw[0]
    early = F.col("user_last_activity") < 1704067200
    warehouse = tempfile.mkdtemp(prefix="upsert-")
    loads.upsert_user_dimension(users.where(early), warehouse)
    later = users.where(~F.coalesce(early, F.lit(False)))
    once = rows(loads.upsert_user_dimension(later, warehouse).collect())
    twice = rows(loads.upsert_user_dimension(later, warehouse).collect())
    full = rows(jobs.dim_user(spark, data("odd")).collect())
    assert once == twice == full
