"""Approximate queries within their stated error, and the propensity model."""

from __future__ import annotations

import random
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import sketches
from tests.conftest import data


def test_distinct_users_estimate_within_error(spark):
    clean = jobs.clean_events(spark, data("sf0.01"))
    known = clean.where(F.col("campaign_id").isNotNull() & F.col("user_id").isNotNull())
    exact = {r.campaign_id: r.n for r in known.groupBy("campaign_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    est = {r.campaign_id: r.users_estimate for r in sketches.approx_distinct_users(clean).collect()}
    assert set(est) == set(exact)
    for cid, n in exact.items():
        if n <= 100:
            assert est[cid] == n
        else:
            assert abs(est[cid] - n) <= 0.05 * n


def test_percentiles_within_rank_error(spark):
    src = data("sf0.01")
    got = {r.event_type: r for r in jobs.response_time_percentiles(spark, src).collect()}
    fact = jobs.Export(spark, src).fact_rows()
    days = F.col("user_response_time_in_days")
    values = {}
    for r in fact.where(days.isNotNull() & (days != -1)).select(F.lower(F.trim("event_type")).alias("k"), days).collect():
        values.setdefault(r.k, []).append(r.user_response_time_in_days)
    for kind, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[kind].responses == n
        for q, v in ((0.5, got[kind].p50_days), (0.9, got[kind].p90_days), (0.99, got[kind].p99_days)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_heavy_campaigns_cover_every_one_percent_campaign(spark):
    src = data("odd")
    sent = spark.read.parquet(f"{src}/sent_events.parquet")
    total = sent.count()
    exact = {r.campaign_id: r["count"] for r in sent.groupBy("campaign_id").count().collect() if r.campaign_id}
    got = {r.campaign_id: r for r in jobs.heavy_campaigns(spark, src).collect()}
    assert {c for c, n in exact.items() if n >= 0.01 * total} <= set(got)
    for cid, r in got.items():
        assert exact[cid] >= 0.009 * total
        assert abs(r.sent_estimate - exact[cid]) <= 0.001 * total


def test_model_fit_after_a_load_in_the_same_session(spark):
    import tempfile

    from starmart.plans import loads
    from starmart.sources.readers import read_feeds, read_raw
    src = data("sf0.001")
    users, campaigns = read_raw(spark, src, "users"), read_raw(spark, src, "campaigns")
    loads.build_warehouse(users, campaigns, read_feeds(spark, src), tempfile.mkdtemp(prefix="wh-")).collect()
    assert jobs.unsubscribe_propensity(spark, src).count() > 0
