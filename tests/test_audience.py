"""As-of attributes, subtotals, mailing pressure and audiences on hand-worked rows, and the laws they keep.

All users and events here are made up for the tests.
"""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import audience, history
from tests.conftest import data, rows

CLEAN = ("campaign_id string, course_campaign_name string, user_id long, user_name string, campaign_date date, digital_marketing_team string, "
         "event_status int, event_type string, marketing_product string, user_response_time long, user_response_time_in_days double")
USERS = ("user_id string, user_name string, user_email string, user_country string, user_state string, user_timezone string, "
         "user_last_activity int, user_device_type string")
DAY = 86400


def _events(spark, *events):
    """Clean events from (campaign, user, date, type)."""
    return spark.createDataFrame([(c, None, u, None, d, None, 1, t, None, None, None) for c, u, d, t in events], CLEAN)


def test_events_get_the_version_of_their_day(spark):
    users = [("7", "a", None, country, None, None, int(day * DAY), None) for country, day in (("ES", 10), ("FR", 20.2), ("IT", 20.9), ("PT", 30))]
    users += [("007", "b", None, "DE", None, None, 15 * DAY, None), ("x", "c", None, "UK", None, None, 1, None)]
    days = {5: "DE", 15: "DE", 99: "DE"}
    events = _events(spark, *[("c", 7, date(1970, 1, 1 + d) if d < 31 else None, "open") for d in days], ("c", 8, None, "open"), ("c", None, None, "open"))
    versions = history.scd2_user_dimension(spark.createDataFrame(users, USERS))
    got = history.point_in_time_events(events, versions).collect()
    assert len(got) == 5 and {r.user_country for r in got if r.user_id == 7} == {"DE"}  # '007' sorts before '7'
    assert all(r.version is None and r.is_current is None for r in got if r.user_id != 7)
    alone = history.scd2_user_dimension(spark.createDataFrame(users[:4], USERS))
    asked = {9: "ES", 10: "ES", 19: "ES", 20: "IT", 29: "IT", 30: "PT"}
    events = _events(spark, *[("c", 7, date(1970, 1, 1) if d == 0 else date.fromordinal(date(1970, 1, 1).toordinal() + d), "open") for d in asked], ("c", 7, None, "open"))
    got = {r.campaign_date and (r.campaign_date - date(1970, 1, 1)).days: r.user_country for r in history.point_in_time_events(events, alone).collect()}
    assert got == asked | {None: "ES"}


def test_later_versions_leave_earlier_events_alone(spark):
    users, events = jobs.scan_users(spark, data("odd")), jobs.clean_events(spark, data("odd"))
    before = history.point_in_time_events(events, history.scd2_user_dimension(users)).drop("is_current")
    later = users.groupBy("user_id").agg(F.max("user_last_activity").alias("last")).where("last is not null").select(
        "user_id", F.lit("new").alias("user_name"), F.lit(None).alias("user_email"), F.lit("ZZ").alias("user_country"), F.lit("Z").alias("user_state"),
        F.lit("Z").alias("user_timezone"), (F.col("last") + 1000 * DAY).cast("int").alias("user_last_activity"), F.lit("new").alias("user_device_type"))
    after = history.point_in_time_events(events, history.scd2_user_dimension(users.unionByName(later))).drop("is_current")
    known = F.coalesce("campaign_date", F.lit("1970-01-01").cast("date")) < "2025-09-01"
    assert rows(before.where(known).collect()) == rows(after.where(known).collect())


def test_subtotals_add_up_and_nulls_stay_apart(spark):
    fact = spark.createDataFrame(
        [(date(2024, 5, 3), 1, "ES", None, 7, "open", 1), (date(2024, 5, 9), 1, None, None, 7, "\tOpen\n", 1), (None, 2, "ES", "tv", 8, "sent", 0)],
        "course_campaign_start_date date, marketing_key int, user_country string, user_device_type string, user_id long, event_type string, event_count int")
    teams = spark.createDataFrame([(1, "TEAM_A"), (2, None)], "marketing_key int, marketing_team string")
    cube = audience.engagement_cube(fact, teams)
    got = {tuple(r[:5]): tuple(r[5:]) for r in cube.collect()}
    assert got["", None, None, None, None] == (3, 2, 0, 2, 0, 0)
    assert got["user_country", None, None, None, None] == (1, 1, 0, 1, 0, 0) and got["user_country", None, None, "ES", None] == (2, 2, 0, 1, 0, 0)
    assert got["start_month,marketing_team", date(2024, 5, 1), "TEAM_A", None, None] == (2, 1, 0, 2, 0, 0)
    assert audience.engagement_cube(fact.limit(0), teams).count() == 0
    whole = jobs.engagement_cube(spark, data("odd")).groupBy("grouped_by").agg(F.sum("events")).collect()
    assert len(whole) == 16 and {r[1] for r in whole} == {jobs.fact_events(spark, data("odd")).count()}


def test_pressure_counts_other_mailings_of_thirty_days(spark):
    sent = {"a": 1, "b": 1, "c": 31, "d": 32, "e": 62}
    events = [(c, 1, date.fromordinal(738000 + d), "sent") for c, d in sent.items()]
    events += [events[0], ("a", 1, date.fromordinal(738090), "SENT"), ("d", 1, None, "click"), ("z", 1, date.fromordinal(738031), "open"), ("y", 1, None, "sent")]
    got = {r.pressure: (r.mailings, r.clicked, r.click_rate) for r in audience.mail_pressure_report(_events(spark, *events)).collect()}
    assert got == {0: (2, 0, 0.0), 1: (2, 1, 0.5), 2: (1, 0, 0.0)}  # a and b: none; d: c; e: d; c: a and b


def test_older_addresses_of_unsubscribed_users_stay_blocked(spark):
    users = spark.createDataFrame(
        [("07", "gone", "Old@x.org ", None, None, None, 1, None), ("07", "gone", "new@x.org", None, None, None, 2, None),
         ("8", "heir", "\told@X.org", None, None, None, 1, None), ("9", "b", "b@x.org", None, None, None, 1, None), ("10", "a", "B@x.org", None, None, None, 1, None),
         ("11", "none", " ", None, None, None, 1, None)], USERS)
    current = users.where("user_last_activity = 2 or user_id <> '07'")
    got = audience.mailing_audience(users, current, _events(spark, ("c", 7, None, "unsubscribe"))).collect()
    assert [tuple(r) for r in got] == [("b@x.org", "10", "a", 2)]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_overlap_is_the_same_from_both_sides(spark, folder):
    fact = jobs.fact_events(spark, data(folder)).cache()
    there = {r.campaign_id: r for r in audience.campaign_overlap_with(fact, "C1000000").collect()}
    other = max(there, key=lambda c: (there[c].shared_users, c))
    back = {r.campaign_id: r for r in audience.campaign_overlap_with(fact, other).collect()}["C1000000"]
    assert (there[other].shared_users, there[other].jaccard) == (back.shared_users, back.jaccard) and back.shared_users > 0
    nobody = audience.campaign_overlap_with(fact, "no such campaign").collect()
    assert len(nobody) == len(there) + 1 and all(r.share_of_given is None and r.jaccard == 0 for r in nobody)
    fact.unpersist()


def test_exported_events_name_nobody(spark):
    fact = jobs.fact_events(spark, data("odd")).cache()
    one, two = (audience.anonymous_events(fact, secret).cache() for secret in ("first", "second"))
    assert one.columns == ["user_token", "user_country", "user_state", "user_device_type", "campaign_id", "user_response_time_in_days", "event_type", "event_count"]
    assert rows(one.drop("user_token").collect()) == rows(two.drop("user_token").collect()) and one.count() == fact.count()
    assert one.join(two, "user_token").count() == 0
    assert one.select("user_token").distinct().count() == fact.select("user_id").distinct().count()
    place = ["user_country", "user_state", "user_device_type"]
    sizes = {tuple(r)[:3]: r.n for r in one.groupBy(*place).agg(F.count_distinct("user_token").alias("n")).collect()}
    shown = {tuple(r)[:3] for r in fact.groupBy(*place).agg(F.count_distinct("user_id").alias("n")).where("n >= 10").collect()}
    assert set(sizes) - {(None, None, None)} == shown and all(n >= 10 for p, n in sizes.items() if p != (None, None, None))
    for df in (fact, one, two):
        df.unpersist()
