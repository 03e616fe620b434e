"""Tasks that sort or group events stay small when the files grow."""

from __future__ import annotations

import re

import pytest

from starmart import jobs
from starmart.operators.numbering import number_rows
from starmart.plans import fact
from starmart.sources import store
from tests.conftest import data


def _partitions(df):
    """The partition counts of the shuffles that the plan keeps apart."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [int(n) for n in re.findall(r"hashpartitioning\([^\n]*, (\d+)\), REPARTITION_BY_NUM", plan)]


def test_stored_rows_are_numbered_in_more_ranges_if_they_are_larger(spark, monkeypatch, tmp_path):
    spark.range(20_000).selectExpr("id", "md5(cast(id as string)) text").write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    monkeypatch.setattr(store, "BYTES_A_TASK", 32 << 10)
    numbered = number_rows(rows, [rows["text"].asc()], "n", from_files=True)
    assert len(numbered.inputFiles()) > 15
    assert [r.n for r in numbered.orderBy("text").select("n").collect()] == list(range(1, 20_001))


def test_restated_facts_keep_their_partitions(spark):
    ex = jobs.Export(spark, data("sf0.001"))
    assert _partitions(fact.restated_campaigns(ex.report_rows(), ex.campaigns_without_key()))
