"""Batches that are loaded twice or stopped half-way, and exports that rename their columns."""

from __future__ import annotations

import pytest

from starmart import jobs
from starmart.plans import fact, loads
from starmart.sources.readers import read_feeds, read_raw, union_feeds
from tests.conftest import data, rows


def test_first_batch_twice_and_stopped_between_its_tables(spark, tmp_path, monkeypatch):
    src = data("sf0.001")
    users, campaigns, events = read_raw(spark, src, "users"), read_raw(spark, src, "campaigns"), union_feeds(read_feeds(spark, src))
    warehouse = str(tmp_path)
    loads.load_user_dimensions(users, warehouse)
    loads.load_campaign_dimensions(campaigns, warehouse)
    with monkeypatch.context() as m:
        m.setattr(fact, "number_fact", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            loads.append_event_batch(events, users, campaigns, warehouse, "b1")
    for _ in range(2):
        loads.append_event_batch(events, users, campaigns, warehouse, "b1")
    stored = [loads.stored(spark, warehouse, t).count() for t in ("fact_events", "rejected_events")]
    assert sum(stored) == events.count()
    assert stored[0] == jobs.fact_events(spark, src).count()


def test_csv_export_and_named_warehouse(spark, tmp_path):
    export, warehouse = tmp_path / "export", str(tmp_path / "warehouse")
    users = spark.read.parquet(f"{data('sf0.001')}/users.parquet")
    users.write.option("header", True).csv(str(export / "users.csv"))
    counts = [rows(jobs.load_user_dimensions(spark, str(export), warehouse).collect()) for _ in range(2)]
    assert counts[0] == counts[1]
    assert loads.stored(spark, warehouse, "dim_user").count() == jobs.dim_user(spark, data("sf0.001")).count()
