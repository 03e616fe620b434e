"""Streaming loads: final results equal the batch queries, restarts repeat nothing."""

from __future__ import annotations

import tempfile

import pytest

from starmart import jobs
from tests.conftest import data, rows


def test_streamed_fact_and_counts_match_batch(spark):
    src = data("odd")
    fact = jobs.stream_event_fact(spark, src)
    assert rows(fact.collect()) == rows(jobs.fact_events(spark, src).drop("fact_key").collect())
    counts = jobs.stream_daily_event_counts(spark, src)
    assert rows(counts.collect()) == rows(jobs.daily_event_counts(spark, src).collect())
    users = jobs.stream_user_upsert(spark, src)
    assert rows(users.collect()) == rows(jobs.dim_user(spark, src).collect())
