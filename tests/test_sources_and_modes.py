"""Sources and sinks by round trip; results independent of ANSI mode."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.sources.readers import read_export, read_raw
from starmart.sources.schemas import CAMPAIGNS_SCHEMA, EVENTS_SCHEMA, USERS_SCHEMA
from starmart.sources.store import read_table, write_table
from tests.conftest import data, rows


def _as_csv_reads_it(df):
    """CSV has no empty text distinct from a missing field: Spark reads both as NULL."""
    return df.select(*[F.when(F.col(c) != "", F.col(c)) if t == "string" else F.col(c) for c, t in df.dtypes])


@pytest.mark.parametrize("table,schema", [("users", USERS_SCHEMA), ("campaigns", CAMPAIGNS_SCHEMA)])
def test_csv_round_trip_binds_by_position(spark, table, schema):
    raw = read_raw(spark, data("odd"), table)
    folder = tempfile.mkdtemp(prefix="csv-")
    renamed = raw.toDF(*[f"c{i}" for i in range(len(raw.columns))])
    (renamed.write.option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{folder}/{table}"))
    back = read_export(spark, f"{folder}/{table}", schema, fmt="csv")
    assert back.columns == raw.columns
    assert rows(back.collect()) == rows(_as_csv_reads_it(raw).collect())


def test_csv_sink_through_the_table_store(spark):
    raw = read_raw(spark, data("odd"), "campaigns")
    table = f"{tempfile.mkdtemp(prefix='store-csv-')}/campaigns"
    write_table(raw, table, fmt="csv", partitions=3)
    back = read_table(spark, table, CAMPAIGNS_SCHEMA, fmt="csv")
    assert rows(back.collect()) == rows(_as_csv_reads_it(raw).collect())


def test_csv_tables_are_stored_compressed(spark, tmp_path):
    write_table(read_raw(spark, data("sf0.01"), "sent_events"), str(tmp_path / "small"), fmt="csv")
    write_table(read_raw(spark, data("sf0.01"), "sent_events"), str(tmp_path / "plain"), fmt="csv", compression="none")
    small, plain = (sum(f.stat().st_size for f in (tmp_path / name).rglob("part-*")) for name in ("small", "plain"))
    assert small * 3 < plain
    both = [read_table(spark, str(tmp_path / name), EVENTS_SCHEMA, fmt="csv") for name in ("small", "plain")]
    assert rows(both[0].collect()) == rows(both[1].collect())


def test_parquet_binding_by_position_and_misfit_fields(spark):
    folder = tempfile.mkdtemp(prefix="misfit-")
    # Made-up rows: the activity column arrives as text, one value is not a number, and
    # the last column is missing.
    spark.createDataFrame(
        [("1", "ann", "a@example.com", "US", "TX", "CST", "17"), ("2", "bo", None, "US", "CA", "PST", "soon")],
        "a string, b string, c string, d string, e string, f string, g string",
    ).write.parquet(f"{folder}/users.parquet")
    got = read_export(spark, f"{folder}/users.parquet", USERS_SCHEMA).collect()
    assert [tuple(r) for r in got] == [
        ("1", "ann", "a@example.com", "US", "TX", "CST", 17, None),
        ("2", "bo", None, "US", "CA", "PST", None, None),
    ]


@pytest.mark.parametrize("name", ["clean_events", "clean_campaigns", "response_days", "fact_events",
                                  "data_quality_report"])
def test_results_do_not_depend_on_ansi_mode(spark, name):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        results = []
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            results.append(rows(getattr(jobs, name)(spark, data("odd")).collect()))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
