"""Physical plans: no Python in the hot path, no cartesian products, top-1 before the shuffle."""

from __future__ import annotations

from starmart import jobs
from starmart.plans import fact
from starmart.sources.store import emptied_folders
from tests.conftest import data


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_has_no_python_and_no_product(spark):
    plan = _plan(jobs.Export(spark, data("sf0.001")).fact_rows())
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_latest_snapshot_is_limited_before_the_shuffle(spark):
    plan = _plan(jobs.clean_users(spark, data("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_report_scans_read_only_needed_columns(spark):
    df = jobs.daily_event_counts(spark, data("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "user_name" not in plan and "marketing_product" not in plan


def test_fact_rows_never_pass_through_one_partition(spark):
    df = jobs.fact_events(spark, data("sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    lines = df._jdf.queryExecution().executedPlan().toString().split("\n")
    singles = [i for i, line in enumerate(lines) if "SinglePartition" in line]
    assert singles, "the per-range offsets are expected to be gathered"
    for i in singles:
        # Only the per-range row counts are gathered: one row per range, never fact rows.
        below = "\n".join(lines[i + 1:i + 5])
        assert "keys=[_range" in below and "campaign_key" not in below


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_emptied_folders_are_found_without_bringing_the_rows_of_a_load_together(spark):
    before = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), ("c", 3)], "load string, year int")
    after = spark.createDataFrame([("a", 1), ("c", 4)], "load string, year int")
    gone = emptied_folders(before, after, ["load", "year"])
    assert "Join" not in _optimized(gone)
    assert {tuple(r) for r in gone.collect()} == {("b", None), ("c", 3)}


def test_cube_copies_no_rows_before_a_shuffle(spark):
    assert "Expand" not in _optimized(jobs.engagement_cube(spark, data("sf0.001")))


def _join_conditions(df) -> list[str]:
    return [line for line in _optimized(df).split("\n") if " Join " in f" {line.lstrip(' +-:')}"]


def test_rejects_are_counted_without_shuffling_whole_events(spark):
    joins = _join_conditions(jobs.rejected_event_summary(spark, data("sf0.001")))
    assert joins and not any("xxhash64" in line for line in joins)


def test_reject_trend_does_not_shuffle_whole_events(spark):
    joins = _join_conditions(jobs.rejected_event_trend(spark, data("sf0.001")))
    assert joins and not any("xxhash64" in line for line in joins)


def test_only_events_without_a_key_are_salted(spark):
    keys = [(1, "C1"), (None, "C1"), (1, None), (None, None)]
    others = [f"'{c}' {c}" for c in fact.EVENT_COLUMNS if c not in ("user_id", "campaign_id")]
    events = spark.createDataFrame(keys, "user_id long, campaign_id string").selectExpr("user_id", "campaign_id", *others)
    assert [r[0] is None for r in events.select(fact.keyless_salt()).collect()] == [True, False, False, False]
    resolved = jobs.Export(spark, data("sf0.001")).resolved()
    assert any("_salt" in line and "CASE WHEN" in line for line in _optimized(resolved).splitlines())


def test_events_as_of_a_day_are_joined_by_stored_salts(spark):
    joins = _join_conditions(jobs.point_in_time_events(spark, data("sf0.001")))
    assert joins and not any("xxhash64" in line for line in joins)


def test_daily_funnel_keeps_its_partitions_apart(spark):
    assert "REPARTITION_BY_NUM" in _plan(jobs.campaign_daily_funnel(spark, data("sf0.001")))


def test_monthly_activity_keeps_its_partitions_apart(spark):
    assert "REPARTITION_BY_NUM" in _plan(jobs.monthly_campaign_activity(spark, data("sf0.001")))


def test_events_meet_their_campaigns_in_partitions_that_stay_apart(spark):
    plan = _plan(jobs.monthly_campaign_activity(spark, data("sf0.001")))
    assert any("REPARTITION_BY_NUM" in line and "_share" in line for line in plan.splitlines())


def test_event_counts_keep_their_partitions_apart(spark):
    assert "REPARTITION_BY_NUM" in _plan(jobs.campaign_event_counts(spark, data("sf0.001")))


def test_funnel_keeps_its_partitions_apart(spark):
    assert "REPARTITION_BY_NUM" in _plan(jobs.campaign_funnel(spark, data("sf0.001")))


def test_journeys_keep_their_partitions_apart(spark):
    assert "REPARTITION_BY_NUM" in _plan(jobs.journey_paths(spark, data("sf0.001")))
