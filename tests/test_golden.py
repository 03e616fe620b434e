"""A hand-sized export whose every result is worked out by hand.

All rows below are made up for the test.  Empty fields are NULL.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.plans import cleaning, dimensions, fact, lookups
from starmart.sources.readers import union_feeds
from starmart.sources.schemas import CAMPAIGNS_SCHEMA, EVENTS_SCHEMA, USERS_SCHEMA

USERS = [
    ("1", "ann", "ann@example.com", "US", "TX", "CST", 20, "mobile"),
    ("1", "ann", "old@example.com", "US", "CA", "PST", 10, "desktop"),
    ("2", "bo", "bo@example.com", "US", "CA", "PST", 5, "desktop"),
    ("3", "cy", "cy@example.com", "US", "CA", "PST", 1, "mobile"),
    ("3", "cy", "cy@example.com", "US", None, "PST", 9, "mobile"),
    ("4", "di", "di@example.com", None, "KA", "IST", 7, "tablet"),
    ("5", None, "ed@example.com", "US", "TX", "MST", None, "mobile"),
    (None, "fay", "fay@example.com", "US", "CA", "PST", 3, "mobile"),
]
CAMPAIGNS = [
    ("C1", "sql", "launch", "data", "100", "40", "10", "1", "team_east", "01/15/2024", "01/29/2024", "email"),
    ("C1", "sql", "relaunch", "data", "90", "30", "9", "1", "team_east", "02/15/2024", "02/29/2024", "email"),
    ("C2", "go", "launch", "dev", "x", "20", "5", "0", "Team_West", "03/01/2024", "03/10/2024", "email"),
    ("C3", "art", "launch", "design", "50", "10", "2", "0", "central", "04/01/2024", "04/15/2024", "email"),
    ("C3", "art", "broken", "design", "50", "10", "2", "0", "central", "2024-04-02", "04/16/2024", "email"),
    (None, "none", "launch", "data", "1", "1", "1", "1", "team_north", "05/01/2024", "05/15/2024", "email"),
]
EVENTS = [
    ("C1", "sql", "1", "ann", "01/15/2024", "team_east", "1", "sent", "email", "-1"),
    ("C1", "sql", "2", "bo", "01/16/2024", "team_east", "1", "open", "email", "12528000"),
    ("C2", "go", "2", "bo", "03/02/2024", "Team_West", "1", "click", "email", "129600000"),
    ("C3", "art", "2", "bo", "04/02/2024", "central", "1", "unsubscribe", "email", "2592000000"),
    ("C1", "sql", "3", "cy", "01/16/2024", "team_east", "1", "open", "email", "1000"),
    ("C1", "sql", "4", "di", "01/16/2024", "team_east", "0", "click", "email", "-1"),
    ("C9", "gone", "2", "bo", "01/16/2024", "team_east", "1", "sent", "email", "-1"),
    ("C1", "sql", "x", "bad", "01/16/2024", "team_east", "1", "sent", "email", "-1"),
]


@pytest.fixture(scope="module")
def export(spark):
    users = spark.createDataFrame(USERS, USERS_SCHEMA)
    campaigns = spark.createDataFrame(CAMPAIGNS, CAMPAIGNS_SCHEMA)
    events = spark.createDataFrame(EVENTS, EVENTS_SCHEMA)
    feeds = {f"{k}_events": events.where(F.col("event_type") == k)
             for k in ("sent", "open", "click", "unsubscribe")}
    clean_users = cleaning.clean_users(users)
    clean_campaigns = cleaning.clean_campaigns(campaigns)
    return {
        "users": users, "campaigns": campaigns, "feeds": feeds,
        "clean_users": clean_users, "clean_campaigns": clean_campaigns,
        "clean_events": cleaning.clean_events(union_feeds(feeds)),
    }


def test_dimensions(export):
    cu, cc = export["clean_users"], export["clean_campaigns"]
    assert sorted(r.user_key for r in dimensions.dim_user(cu).collect()) == ["1_ann", "2_bo", "4_di", "5"]
    assert sorted((r.country_key, r.user_timezone) for r in dimensions.dim_country(cu).collect()) == [
        ("KA", "IST"), ("US_CA", "PST"), ("US_TX", "CST"), ("US_TX", "MST")]
    assert sorted(r.device_type for r in dimensions.dim_device(cu).collect()) == ["desktop", "mobile", "tablet"]
    camp = {r.campaign_key: r for r in dimensions.dim_campaign(cc).collect()}
    assert sorted(camp) == ["C1_sql", "C2_go", "C3_art"]
    assert camp["C1_sql"].campaign_agenda == "launch"
    assert camp["C2_go"].campaign_agenda_sent is None
    assert camp["C3_art"].campaign_agenda == "broken" and camp["C3_art"].campaign_start_date is None
    assert [tuple(r) for r in dimensions.dim_marketing(cc).orderBy("marketing_key").collect()] == [
        (1, "CENTRAL", None), (2, "TEAM_EAST", "EAST"), (3, "TEAM_WEST", "WEST")]
    assert [r.campaign_key for r in cleaning.filter_campaign_duration(cc).collect()] == ["C1_sql"]


def _lookups(export):
    cu, cc = export["clean_users"], export["clean_campaigns"]
    users = lookups.user_lookup(cu, dimensions.dim_user(cu), dimensions.dim_country(cu), dimensions.dim_device(cu))
    return users, lookups.campaign_lookup(cc, dimensions.dim_marketing(cc))


def test_joined_and_derived_user_lookups_agree(export):
    joined, _ = _lookups(export)
    derived = lookups.user_lookup_from_clean(export["clean_users"])
    assert sorted(joined.collect()) == sorted(derived.collect())


def test_conformed_fact_and_rejects(export):
    users, campaigns = _lookups(export)
    got = fact.fact_events(export["clean_events"], users, campaigns).orderBy("fact_key").collect()
    main = [(r.fact_key, r.campaign_key, r.user_key, r.marketing_key, r.country_key, r.event_type, r.event_count,
             r.user_response_time_in_days, r.campaign_year, r.campaign_month, r.campaign_date) for r in got]
    assert main == [
        (1, "C1_sql", "1_ann", 2, "US_TX", "sent", 1, -1.0, 2024, 1, 15),
        (2, "C1_sql", "2_bo", 2, "US_CA", "open", 1, 0.15, 2024, 1, 15),
        (3, "C2_go", "2_bo", 3, "US_CA", "click", 1, 1.5, 2024, 3, 1),
        (4, "C3_art", "2_bo", 1, "US_CA", "unsubscribe", 1, 30.0, None, None, None),
    ]
    rejected = fact.rejected_events(export["clean_events"], users, campaigns).collect()
    assert sorted((r.campaign_id, r.user_id, r.reject_reason) for r in rejected if r.user_id is not None) == [
        ("C1", 3, "unknown_user"), ("C1", 4, "unknown_user"), ("C9", 2, "unknown_campaign")]
    assert [r.reject_reason for r in rejected if r.user_id is None] == ["unknown_user"]


def test_user_key_collisions_are_reported(spark):
    from starmart.plans import quality
    # Made-up users whose id and name texts join to the same key.
    users = spark.createDataFrame([
        ("1_2", "3", "a@example.com", "US", "TX", "CST", 5, "mobile"),
        ("1", "2_3", "b@example.com", "US", "TX", "CST", 5, "mobile"),
        ("7", "x", "c@example.com", "US", "TX", "CST", 5, "mobile"),
    ], USERS_SCHEMA)
    got = quality.user_key_collisions(dimensions.dim_user(cleaning.clean_users(users))).collect()
    assert [tuple(r) for r in got] == [("1_2_3", 2, "1", "1_2")]
