"""Erasure, late arrivals and CSV warehouses, also when they are stopped half-way and run again.

All users, campaigns and events that are written out here are made up for the tests.
"""

from __future__ import annotations

import collections
import os

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import fact, loads, quality
from starmart.sources import store
from starmart.sources.readers import read_export, read_feeds, read_raw, union_feeds
from starmart.sources.schemas import RAW_TABLES, WAREHOUSE_TABLES
from tests.conftest import data, rows


def _raw(spark, folder="sf0.001"):
    src = data(folder)
    return read_raw(spark, src, "users"), read_raw(spark, src, "campaigns"), read_feeds(spark, src)


def _tables(spark, warehouse, names=WAREHOUSE_TABLES):
    return {t: rows(loads.stored(spark, warehouse, t).collect()) for t in names}


def _stop(*args, **kwargs):
    raise RuntimeError("stopped")


def test_declared_tables_have_the_types_of_the_plans(spark):
    for name, schema in WAREHOUSE_TABLES.items():
        made = getattr(jobs, name)(spark, data("sf0.001"))
        assert [(f.name, f.dataType) for f in made.schema] == [(f.name, f.dataType) for f in schema], name


def test_erased_users_are_in_no_file_and_totals_stay(spark, tmp_path, monkeypatch):
    warehouse, (users, campaigns, feeds) = str(tmp_path), _raw(spark)
    loads.build_warehouse(users, campaigns, feeds, warehouse)
    loads.upsert_user_dimension(users, str(tmp_path / "state"))
    before = _tables(spark, warehouse)
    people = [r.user_id for r in loads.stored(spark, warehouse, "fact_events").select("user_id").distinct().orderBy("user_id").limit(40).collect()]
    people += [r.user_id for r in loads.stored(spark, warehouse, "rejected_events").where("user_id is not null").select("user_id").distinct().orderBy("user_id").limit(10).collect()]
    asked = spark.createDataFrame([(p,) for p in [*people, people[0], None]], "user_id long")
    with monkeypatch.context() as m:
        done = []
        m.setattr(loads, "rewrite_table", lambda *a, **k: _stop() if done else done.append(store.rewrite_table(*a, **k)))
        with pytest.raises(RuntimeError):
            loads.erase_users(asked, warehouse)
    for _ in range(2):
        loads.erase_users(asked, warehouse)
        after = _tables(spark, warehouse)
        gone = set(people)
        assert after["fact_events"] == rows(
            [*(None if i in (2, 6, 7) and r[6] in gone else x for i, x in enumerate(r))] for r, n in before["fact_events"].items() for _ in range(n))
        assert sum(after["rejected_events"].values()) == sum(before["rejected_events"].values())
        assert not gone & {r[2] for r in after["rejected_events"]} and all(int(r[1]) not in gone for r in after["dim_user"] if r[1].isdigit())
    for folder, _, files in os.walk(warehouse):
        if any(f.endswith(".parquet") for f in files) and "state" not in folder:
            held = spark.read.parquet(folder)
            if "user_id" in held.columns:
                assert held.where(F.col("user_id").try_cast("long").isin(people)).isEmpty(), folder
    state = str(tmp_path / "state")
    loads.erase_users(asked, state)
    assert loads.stored(spark, state, "dim_user").where(F.col("user_id").try_cast("long").isin(people)).isEmpty()
    everyone = loads.stored(spark, state, "dim_user").select(F.col("user_id").try_cast("long").alias("user_id"))
    loads.erase_users(everyone, state)
    assert loads.stored(spark, state, "dim_user").where(F.col("user_id").rlike("^[0-9]+$")).isEmpty()


@pytest.mark.parametrize("stopped_at", ["number_fact", "rejected_rows", None])
def test_late_users_and_campaigns_are_matched_once(spark, tmp_path, monkeypatch, stopped_at):
    warehouse, (users, campaigns, feeds) = str(tmp_path), _raw(spark)
    known = users.where("user_last_activity < 1704067200"), campaigns.where("course_campaign_start_date like '%2023'")
    loads.build_warehouse(*known, feeds, warehouse)
    first = _tables(spark, warehouse)
    loads.load_user_dimensions(users, warehouse)
    loads.load_campaign_dimensions(campaigns, warehouse)
    if stopped_at:
        with monkeypatch.context() as m:
            m.setattr(fact, stopped_at, _stop)
            with pytest.raises(RuntimeError):
                loads.replay_rejected_events(users, campaigns, warehouse, "late")
    for _ in range(2):
        loads.replay_rejected_events(users, campaigns, warehouse, "late")
        got = loads.stored(spark, warehouse, "fact_events", with_load=True)
        assert rows(got.where("load = 'full'").drop("load").collect()) == first["fact_events"]
        again = fact.resolve_events(
            loads.cleaning.clean_events(union_feeds(feeds)), jobs.user_lookup(spark, data("sf0.001")), jobs.campaign_lookup(spark, data("sf0.001")))
        left = loads.stored(spark, warehouse, "rejected_events")
        assert got.count() + left.count() == union_feeds(feeds).count()
        assert 0 < left.count() < sum(first["rejected_events"].values())
        assert not rows(left.collect()) - rows(fact.rejected_rows(again).collect())
        keys = sorted(r.fact_key for r in got.select("fact_key").collect())
        assert keys == list(range(1, len(keys) + 1))


def _corrected(campaigns):
    team = F.when(F.col("campaign_category") == "finance", "team_west").otherwise(F.col("digital_marketing_team"))
    return campaigns.withColumn("digital_marketing_team", team)


def test_corrected_campaigns_reach_stored_facts(spark, tmp_path, monkeypatch):
    folder = "odd"
    warehouse, (users, campaigns, feeds) = str(tmp_path), _raw(spark, folder)
    by_year = loads.FactFormat(partition_by=("campaign_year",))
    # Made up: the stored fact has some campaigns a year too early, and some without a team.
    first = campaigns.withColumns({
        "course_campaign_start_date": F.regexp_replace("course_campaign_start_date", "2024$", "2023"),
        "digital_marketing_team": F.when(~F.coalesce(F.col("campaign_id").endswith("7"), F.lit(False)), F.col("digital_marketing_team"))})
    loads.build_warehouse(users, first, feeds, warehouse, fact_format=by_year)
    before = loads.stored(spark, warehouse, "fact_events").collect()
    right = _corrected(campaigns)
    for step in ("rewrite_table", "_add_to_fact"):
        with monkeypatch.context() as m:
            m.setattr(loads, step, _stop)
            with pytest.raises(RuntimeError):
                loads.restate_campaigns(users, right, warehouse, "corrected", fact_format=by_year)
    clean = loads.cleaning.clean_campaigns(right)
    teams = loads.dimensions.dim_marketing(clean)
    want = rows(fact.fact_rows(fact.match_events(
        loads.cleaning.clean_events(union_feeds(feeds)), jobs.user_lookup(spark, data(folder)), loads.lookups.campaign_lookup(clean, teams))).collect())
    for _ in range(2):
        loads.restate_campaigns(users, right, warehouse, "corrected", fact_format=by_year)
        after = loads.stored(spark, warehouse, "fact_events").collect()
        assert rows(r[1:] for r in after) == want
        assert sorted(r.fact_key for r in after) == list(range(1, len(after) + 1)) and len(after) > len(before)
        event = ("fact_key", "user_key", "campaign_id", "event_type", "event_count", "user_response_time_in_days")
        assert not rows([r[c] for c in event] for r in before) - rows([r[c] for c in event] for r in after)
        assert len(after) + loads.stored(spark, warehouse, "rejected_events").count() == union_feeds(feeds).count()
    assert rows(loads.stored(spark, warehouse, "dim_marketing").collect()) == rows(teams.collect())


def test_a_correction_may_not_take_campaigns_away(spark, tmp_path):
    warehouse, (users, campaigns, feeds) = str(tmp_path), _raw(spark)
    loads.build_warehouse(users, campaigns, feeds, warehouse)
    before = _tables(spark, warehouse)
    with pytest.raises(ValueError, match="lack"):
        loads.restate_campaigns(users, campaigns.where("campaign_id not like '%1'"), warehouse, "fewer")
    assert _tables(spark, warehouse) == before


def _exports(spark, folder, target):
    for name in RAW_TABLES:
        raw = read_raw(spark, data(folder), name)
        raw.repartition(2).write.options(**store.CSV_TEXT, header=True).csv(f"{target}/{name}.csv")


def test_csv_exports_give_the_same_warehouse(spark, tmp_path):
    export, warehouse = str(tmp_path / "export"), str(tmp_path / "warehouse")
    _exports(spark, "odd", export)
    as_csv = loads.FactFormat("csv", ("campaign_year", "campaign_month"))
    for _ in range(2):
        ex = jobs.Export(spark, export)
        loads.build_warehouse(ex.raw("users"), ex.raw("campaigns"), ex.feeds(), warehouse, fact_format=as_csv)
        got = loads.stored(spark, warehouse, "fact_events", "csv")
        assert rows(got.collect()) == rows(jobs.fact_events(spark, data("odd")).collect())
    assert os.path.isdir(f"{warehouse}/fact_events/load=full/campaign_year=2024")


def test_any_text_survives_csv(spark, tmp_path):
    texts = ['a,"b"', "back\\slash\\", '\\"', "two\nlines\r\nand\rmore", " outer \t", "#x", "é\U0001f600", '"', "\\", "NULL", None, "last"]
    frame = spark.createDataFrame([(str(i), t, *[None] * 6) for i, t in enumerate(texts)], RAW_TABLES["users"])
    frame.write.options(**store.CSV_TEXT, header=True).csv(str(tmp_path / "in"))
    back = read_export(spark, str(tmp_path / "in"), RAW_TABLES["users"], fmt="csv")
    assert {int(r.user_id): r.user_name for r in back.collect()} == dict(enumerate(texts))
    store.write_table(back, str(tmp_path / "out"), fmt="csv")
    stored = store.read_table(spark, str(tmp_path / "out"), RAW_TABLES["users"], fmt="csv")
    assert {int(r.user_id): r.user_name for r in stored.collect()} == dict(enumerate(texts))


def test_keys_without_and_with_several_rows(spark):
    events = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), ("c", 2), (None, 3)], "user_key string, marketing_key int")
    dims = {"user_key": spark.createDataFrame([("a",), ("a",), ("c",), ("C",)], "user_key string"),
            "marketing_key": spark.createDataFrame([(1,), (2,), (None,)], "marketing_key int")}
    assert {tuple(r) for r in quality.key_check(events, dims).collect()} == {("user_key", 5, 2, 2), ("marketing_key", 5, 2, 0)}
    assert {tuple(r) for r in quality.key_check(events.limit(0), dims).collect()} == {("user_key", 0, 0, 0), ("marketing_key", 0, 0, 0)}
