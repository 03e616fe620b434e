"""The command-line entry point."""

from __future__ import annotations

import tempfile

from starmart.__main__ import available, main
from tests.conftest import data


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split("\n")
    assert {line.split()[0] for line in listed if line.strip()} == set(available())
    assert {"fact_events", "build_warehouse", "clean_users", "stream_event_fact"} <= set(available())


def test_writes_a_job_result(spark):
    out = f"{tempfile.mkdtemp(prefix='cli-')}/marketing"
    assert main(["dim_marketing", data("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
