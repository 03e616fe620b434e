"""Every query with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from starmart import jobs
from starmart.plans import audience, cleaning, dimensions, fact, history, loads, lookups, quality, reports
from tests.conftest import assert_same, data

STATEMENTS = {
    "union_events": cleaning.UNION_EVENTS_SQL,
    "keep_latest": cleaning.KEEP_LATEST_SQL,
    "first_touch": cleaning.FIRST_TOUCH_SQL,
    "require_not_null": cleaning.REQUIRE_USER_COLUMNS_SQL,
    "filter_campaign_duration": cleaning.CAMPAIGN_DURATION_SQL,
    "clean_users": cleaning.CLEAN_USERS_SQL,
    "clean_campaigns": cleaning.CLEAN_CAMPAIGNS_SQL,
    "clean_events": cleaning.CLEAN_EVENTS_SQL,
    "null_profile": quality.NULL_PROFILE_SQL,
    "response_days": quality.RESPONSE_DAYS_SQL,
    "parse_campaign_dates": quality.PARSE_CAMPAIGN_DATES_SQL,
    "campaign_counters": quality.CAMPAIGN_COUNTERS_SQL,
    "marketing_place": quality.MARKETING_PLACE_SQL,
    "campaign_date_parts": quality.CAMPAIGN_DATE_PARTS_SQL,
    "duplicate_event_report": quality.DUPLICATE_EVENT_REPORT_SQL,
    "data_quality_report": quality.DATA_QUALITY_REPORT_SQL,
    "campaign_name_conflicts": quality.CAMPAIGN_NAME_CONFLICTS_SQL,
    "user_id_conflicts": quality.USER_ID_CONFLICTS_SQL,
    "state_timezone_conflicts": quality.STATE_TIMEZONE_CONFLICTS_SQL,
    "dim_user": dimensions.DIM_USER_SQL,
    "dim_country": dimensions.DIM_COUNTRY_SQL,
    "dim_device": dimensions.DIM_DEVICE_SQL,
    "dim_campaign": dimensions.DIM_CAMPAIGN_SQL,
    "dim_marketing": dimensions.DIM_MARKETING_SQL,
    "user_lookup": lookups.USER_LOOKUP_SQL,
    "campaign_lookup": lookups.CAMPAIGN_LOOKUP_SQL,
    "fact_events": fact.FACT_EVENTS_SQL,
    "rejected_events": fact.REJECTED_EVENTS_SQL,
    "rejected_event_summary": fact.REJECTED_EVENT_SUMMARY_SQL,
    "preview_rows": fact.PREVIEW_ROWS_SQL,
    "campaign_funnel": reports.CAMPAIGN_FUNNEL_SQL,
    "campaign_event_counts": reports.CAMPAIGN_EVENT_COUNTS_SQL,
    "daily_event_counts": reports.DAILY_EVENT_COUNTS_SQL,
    "monthly_campaign_activity": reports.MONTHLY_CAMPAIGN_ACTIVITY_SQL,
    "team_performance": reports.TEAM_PERFORMANCE_SQL,
    "country_engagement": reports.COUNTRY_ENGAGEMENT_SQL,
    "device_engagement": reports.DEVICE_ENGAGEMENT_SQL,
    "response_time_stats": reports.RESPONSE_TIME_STATS_SQL,
    "top_campaigns_by_clicks": reports.TOP_CAMPAIGNS_BY_CLICKS_SQL,
    "top_users_by_engagement": reports.TOP_USERS_BY_ENGAGEMENT_SQL,
    "unsubscribed_users": reports.UNSUBSCRIBED_USERS_SQL,
    "never_engaged_users": reports.NEVER_ENGAGED_USERS_SQL,
    "campaign_target_vs_actual": reports.CAMPAIGN_TARGET_VS_ACTUAL_SQL,
    "late_event_report": reports.LATE_EVENT_REPORT_SQL,
    "user_first_last_event": reports.USER_FIRST_LAST_EVENT_SQL,
    "cohort_open_retention": reports.COHORT_OPEN_RETENTION_SQL,
    "scd2_user_dimension": history.SCD2_USER_DIMENSION_SQL,
    "build_warehouse": loads.WAREHOUSE_COUNTS_SQL,
    "load_user_dimensions": loads.USER_DIMENSION_COUNTS_SQL,
    "load_campaign_dimensions": loads.CAMPAIGN_DIMENSION_COUNTS_SQL,
    "load_event_fact": loads.EVENT_LOAD_COUNTS_SQL,
    "stream_event_fact": fact.FACT_ROWS_SQL,
    "stream_daily_event_counts": reports.DAILY_EVENT_COUNTS_SQL,
    "stream_dedup_events": cleaning.DISTINCT_EVENTS_SQL,
    "stream_user_upsert": dimensions.DIM_USER_SQL,
    "stream_recipient_status": reports.RECIPIENT_STATUS_SQL,
    "user_key_collisions": quality.USER_KEY_COLLISIONS_SQL,
    "rejected_event_trend": fact.REJECTED_EVENT_TREND_SQL,
    "keep_earliest": cleaning.KEEP_EARLIEST_SQL,
    "sql_over_view": quality.TYPING_BY_PRODUCT_SQL,
    "point_in_time_events": history.POINT_IN_TIME_EVENTS_SQL,
    "engagement_cube": audience.ENGAGEMENT_CUBE_SQL,
    "mail_pressure_report": audience.MAIL_PRESSURE_REPORT_SQL,
    "mailing_audience": audience.MAILING_AUDIENCE_SQL,
    "campaign_overlap_with": audience.overlap_sql("C1000000"),
    "campaign_daily_funnel": reports.CAMPAIGN_DAILY_FUNNEL_SQL,
    "journey_paths": audience.JOURNEY_PATHS_SQL,
    "user_engagement_scores": audience.USER_ENGAGEMENT_SCORES_SQL,
    "feed_type_mismatches": quality.FEED_TYPE_MISMATCHES_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_statement(spark, duck, folder, name):
    df = getattr(jobs, name)(spark, data(folder))
    assert_same(df, duck(folder), STATEMENTS[name])


@pytest.mark.parametrize("table", ["users", "campaigns", "sent_events", "open_events", "click_events",
                                   "unsubscribe_events"])
def test_scans_return_every_row_as_stored(spark, duck, table):
    df = getattr(jobs, f"scan_{table}")(spark, data("odd"))
    assert_same(df, duck("odd"), f"SELECT * FROM {table}")


def test_row_count_audit_counts_and_one_run_date(spark, duck):
    got = jobs.row_count_audit(spark, data("odd")).collect()
    assert len({r.run_date for r in got}) == 1
    con = duck("odd")
    want = {t: con.sql(f"SELECT count(*) FROM {t}").fetchall()[0][0] for t in
            ("users", "campaigns", "sent_events", "open_events", "click_events", "unsubscribe_events")}
    want["clean_users"] = con.sql(f"SELECT count(*) FROM ({cleaning.CLEAN_USERS_SQL})").fetchall()[0][0]
    want["clean_campaigns"] = con.sql(f"SELECT count(*) FROM ({cleaning.CLEAN_CAMPAIGNS_SQL})").fetchall()[0][0]
    assert {r.table_name: r.row_count for r in got} == want


def test_schema_report_lists_the_stored_types(spark):
    got = jobs.schema_report(spark, data("sf0.001")).collect()
    by_table = {}
    for r in sorted(got, key=lambda r: (r.table_name, r.ordinal)):
        by_table.setdefault(r.table_name, []).append(f"{r.column_name} {r.data_type}")
    assert by_table["dim_marketing"] == ["marketing_key int", "marketing_team string", "marketing_place string"]
    assert by_table["dim_device"] == ["device_key string", "device_type string"]
    assert by_table["fact_events"][:7] == [
        "fact_key bigint", "campaign_key string", "user_key string", "marketing_key int", "country_key string",
        "device_key string", "user_id bigint"]
    assert by_table["fact_events"][-6:] == [
        "user_response_time_in_days double", "event_type string", "event_count int", "campaign_year int",
        "campaign_month int", "campaign_date int"]
    assert set(by_table) == {"dim_user", "dim_country", "dim_device", "dim_campaign", "dim_marketing", "fact_events"}
