"""Runnable jobs: each takes a Spark session and an export folder and returns a DataFrame.

The export folder holds the six raw tables as ``<table>.parquet`` (users, campaigns,
sent_events, open_events, click_events, unsubscribe_events).  Jobs that store tables
write below ``spark.checkpoint.dir``; the load plans also accept explicit locations.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import profile
from starmart.plans import (
    audience, cleaning, dimensions, fact, history, identity, literal, loads, lookups, propensity, quality, reports,
    sketches,
)
from starmart.sources.readers import read_feeds, read_raw, union_feeds
from starmart.sources.schemas import RAW_TABLES, WAREHOUSE_TABLES
from starmart.sources.store import scratch_path, shared_dir
from starmart.streaming import feeds as streams


class Export:
    """The raw tables of one export folder and the cleaned views built from them.

    Views are built lazily and reused, so a job that needs clean users twice plans the
    same subtree twice and Spark reuses its shuffle.
    """

    def __init__(self, spark: SparkSession, source_dir: str, fmt: str | None = None):
        self.spark, self.source_dir, self.fmt = spark, source_dir, fmt
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def raw(self, table: str) -> DataFrame:
        return self._get(f"raw:{table}", lambda: read_raw(self.spark, self.source_dir, table, self.fmt))

    def feeds(self) -> dict[str, DataFrame]:
        return read_feeds(self.spark, self.source_dir, self.fmt)

    def events(self) -> DataFrame:
        return self._get("events", lambda: union_feeds(self.feeds()))

    def clean_users(self) -> DataFrame:
        return self._get("clean_users", lambda: cleaning.clean_users(self.raw("users")))

    def clean_campaigns(self) -> DataFrame:
        return self._get("clean_campaigns", lambda: cleaning.clean_campaigns(self.raw("campaigns")))

    def clean_events(self) -> DataFrame:
        return self._get("clean_events", lambda: cleaning.clean_events(self.events()))

    def dim_user(self) -> DataFrame:
        return dimensions.dim_user(self.clean_users())

    def dim_country(self) -> DataFrame:
        return dimensions.dim_country(self.clean_users())

    def dim_device(self) -> DataFrame:
        return dimensions.dim_device(self.clean_users())

    def dim_campaign(self) -> DataFrame:
        return dimensions.dim_campaign(self.clean_campaigns())

    def dim_marketing(self) -> DataFrame:
        return self._get("dim_marketing", lambda: dimensions.dim_marketing(self.clean_campaigns()))

    def user_lookup(self) -> DataFrame:
        return self._get("user_lookup", lambda: lookups.user_lookup_from_clean(self.clean_users()))

    def campaign_lookup(self) -> DataFrame:
        return self._get("campaign_lookup", lambda: lookups.campaign_lookup(
            self.clean_campaigns(), self.dim_marketing()))

    def resolved(self, extra: tuple[str, ...] = ()) -> DataFrame:
        def build():
            events = self.clean_events() if not extra else cleaning.clean_events(
                union_feeds(self.feeds(), feed_column="feed"), keep=extra)
            return fact.resolve_events(events, self.user_lookup(), self.campaigns_without_key(), extra)
        return self._get(f"resolved:{extra}", build)

    def fact_rows(self) -> DataFrame:
        """Matched fact rows without the fact key."""
        return self._get("fact_rows", lambda: fact.fact_rows(fact.match_events(
            self.clean_events(), self.user_lookup(), self.campaign_lookup())))

    def campaigns_without_key(self) -> DataFrame:
        """The campaign lookup for results without the marketing key, which spares numbering the teams."""
        return lookups.campaign_lookup_without_key(self.clean_campaigns())

    def matched_events(self) -> DataFrame:
        return fact.match_events(self.clean_events(), self.user_lookup(), self.campaigns_without_key())

    def report_rows(self) -> DataFrame:
        """Fact rows for reports that leave out both the fact key and the marketing key."""
        return self._get("report_rows", lambda: fact.fact_rows(self.matched_events()))

    def fact_events(self) -> DataFrame:
        return self._get("fact_events", lambda: fact.number_fact(self.fact_rows()))


# -- sources --------------------------------------------------------------------------

def scan_users(spark, source_dir):
    """Raw user snapshots with the fixed schema."""
    return read_raw(spark, source_dir, "users")


def scan_campaigns(spark, source_dir):
    """Raw campaign rows with the fixed schema."""
    return read_raw(spark, source_dir, "campaigns")


def scan_sent_events(spark, source_dir):
    """Raw sent-email events with the fixed event schema."""
    return read_raw(spark, source_dir, "sent_events")


def scan_open_events(spark, source_dir):
    """Raw e-mail open events with the fixed event schema."""
    return read_raw(spark, source_dir, "open_events")


def scan_click_events(spark, source_dir):
    """Raw link-click events with the fixed event schema."""
    return read_raw(spark, source_dir, "click_events")


def scan_unsubscribe_events(spark, source_dir):
    """Raw unsubscribe events with the fixed event schema."""
    return read_raw(spark, source_dir, "unsubscribe_events")


# -- cleaning -------------------------------------------------------------------------

def union_events(spark, source_dir):
    """The four feeds as one table, repeats kept."""
    return Export(spark, source_dir).events()


def keep_latest(spark, source_dir):
    """Latest raw snapshot per user id, before null filtering."""
    return cleaning.keep_latest(read_raw(spark, source_dir, "users"))


def require_not_null(spark, source_dir):
    """User snapshots that carry id, device type and state."""
    return cleaning.require_user_columns(read_raw(spark, source_dir, "users"))


def clean_users(spark, source_dir):
    """One current row per user id."""
    return Export(spark, source_dir).clean_users()


def clean_campaigns(spark, source_dir):
    """Typed campaigns, one row per (id, name)."""
    return Export(spark, source_dir).clean_campaigns()


def clean_events(spark, source_dir):
    """Typed union of the four feeds."""
    return Export(spark, source_dir).clean_events()


def keep_earliest(spark, source_dir):
    """Earliest typed row per (campaign id, name), before the id is required."""
    return cleaning.keep_earliest(read_raw(spark, source_dir, "campaigns"))


def sql_over_view(spark, source_dir, statement=quality.TYPING_BY_PRODUCT):
    """A SQL statement over the typed events, bound as ``{events}``; by default what typing lost, by product."""
    return spark.sql(statement, events=Export(spark, source_dir).clean_events())


def filter_campaign_duration(spark, source_dir):
    """Clean campaigns lasting exactly 14 days."""
    return cleaning.filter_campaign_duration(Export(spark, source_dir).clean_campaigns())


def first_touch(spark, source_dir):
    """Each user's earliest event per campaign."""
    return cleaning.first_touch(Export(spark, source_dir).clean_events())


# -- dimensions and lookups -----------------------------------------------------------

def dim_user(spark, source_dir):
    """User dimension."""
    return Export(spark, source_dir).dim_user()


def dim_country(spark, source_dir):
    """Geography dimension."""
    return Export(spark, source_dir).dim_country()


def dim_device(spark, source_dir):
    """Device dimension."""
    return Export(spark, source_dir).dim_device()


def dim_campaign(spark, source_dir):
    """Campaign dimension."""
    return Export(spark, source_dir).dim_campaign()


def dim_marketing(spark, source_dir):
    """Marketing-team dimension."""
    return Export(spark, source_dir).dim_marketing()


def user_lookup(spark, source_dir):
    """Dimension keys per clean user."""
    return Export(spark, source_dir).user_lookup()


def campaign_lookup(spark, source_dir):
    """One campaign row and marketing key per campaign id."""
    return Export(spark, source_dir).campaign_lookup()


# -- fact -----------------------------------------------------------------------------

def fact_events(spark, source_dir):
    """The conformed event fact, numbered gap-free."""
    return Export(spark, source_dir).fact_events()


def rejected_events(spark, source_dir):
    """Events the fact drops, with the reason."""
    return fact.rejected_rows(Export(spark, source_dir).resolved())


# -- text mappings --------------------------------------------------------------------

def response_days(spark, source_dir):
    """Distinct raw response-time texts with milliseconds and rounded days."""
    return quality.response_days_map(Export(spark, source_dir).events())


def parse_campaign_dates(spark, source_dir):
    """Distinct raw campaign date texts with the parsed date."""
    return quality.campaign_dates_map(read_raw(spark, source_dir, "campaigns"))


def campaign_counters(spark, source_dir):
    """Distinct raw planned-counter texts with their int value."""
    return quality.campaign_counters_map(read_raw(spark, source_dir, "campaigns"))


def marketing_place(spark, source_dir):
    """Distinct raw team texts with the upper-cased team and place."""
    return quality.marketing_place_map(read_raw(spark, source_dir, "campaigns"))


def campaign_date_parts(spark, source_dir):
    """Year, month and day of each clean campaign's start."""
    return quality.campaign_date_parts(Export(spark, source_dir).clean_campaigns())


# -- audits ---------------------------------------------------------------------------

def _raw_tables(spark, source_dir) -> dict[str, DataFrame]:
    ex = Export(spark, source_dir)
    return {t: ex.raw(t) for t in RAW_TABLES}


def row_count_audit(spark, source_dir):
    """Rows per raw table and cleaned stage, stamped with the run date."""
    ex = Export(spark, source_dir)
    tables = {**{t: ex.raw(t) for t in RAW_TABLES},
              "clean_users": ex.clean_users(), "clean_campaigns": ex.clean_campaigns()}
    return profile.row_counts(tables).withColumn("run_date", F.current_date())


def null_profile(spark, source_dir):
    """NULL counts per column of every raw table."""
    return profile.null_profile(_raw_tables(spark, source_dir))


def data_quality_report(spark, source_dir):
    """NULL and unparseable counts of the parsed raw columns."""
    return quality.data_quality(_raw_tables(spark, source_dir))


def duplicate_event_report(spark, source_dir):
    """Exact repeated rows per event feed."""
    return profile.duplicate_report(Export(spark, source_dir).feeds())


def schema_report(spark, source_dir):
    """Columns of the five dimensions and the fact, as they are declared."""
    return profile.schema_report(spark, {name: schema for name, schema in WAREHOUSE_TABLES.items() if name != "rejected_events"})


def preview_rows(spark, source_dir):
    """The first ten fact rows by fact key."""
    return fact.first_fact_rows(Export(spark, source_dir).fact_rows(), 10)


# -- conflicts ------------------------------------------------------------------------

def campaign_name_conflicts(spark, source_dir):
    """Campaign ids with several clean names and the name kept."""
    return quality.campaign_name_conflicts(Export(spark, source_dir).clean_campaigns())


def user_id_conflicts(spark, source_dir):
    """User numbers with several id texts and the text kept."""
    return quality.user_id_conflicts(Export(spark, source_dir).clean_users())


def state_timezone_conflicts(spark, source_dir):
    """Country and state pairs with several timezones."""
    return quality.state_timezone_conflicts(Export(spark, source_dir).dim_country())


# -- reports --------------------------------------------------------------------------

def campaign_funnel(spark, source_dir):
    """Distinct users per funnel stage and rates, per campaign."""
    return reports.campaign_funnel(Export(spark, source_dir).report_rows())


def campaign_event_counts(spark, source_dir):
    """Fact rows, done rows and users per campaign and type."""
    return reports.campaign_event_counts(Export(spark, source_dir).report_rows())


def daily_event_counts(spark, source_dir):
    """Events per date and type before matching."""
    return reports.daily_event_counts(Export(spark, source_dir).clean_events())


def monthly_campaign_activity(spark, source_dir):
    """Fact activity by campaign start month."""
    return reports.monthly_campaign_activity(Export(spark, source_dir).report_rows())


def team_performance(spark, source_dir):
    """Done events per marketing team."""
    ex = Export(spark, source_dir)
    return reports.team_performance(ex.fact_rows(), ex.dim_marketing())


def country_engagement(spark, source_dir):
    """Engagement per country and state."""
    return reports.country_engagement(Export(spark, source_dir).report_rows())


def device_engagement(spark, source_dir):
    """Engagement per device type."""
    return reports.device_engagement(Export(spark, source_dir).report_rows())


def response_time_stats(spark, source_dir):
    """Response-time summary per type."""
    return reports.response_time_stats(Export(spark, source_dir).report_rows())


def top_campaigns_by_clicks(spark, source_dir):
    """Top ten campaigns by distinct clicking users."""
    return reports.top_campaigns_by_clicks(Export(spark, source_dir).report_rows())


def top_users_by_engagement(spark, source_dir):
    """Top hundred users by done opens and clicks."""
    return reports.top_users_by_engagement(Export(spark, source_dir).report_rows())


def unsubscribed_users(spark, source_dir):
    """Users with a done unsubscribe."""
    return reports.unsubscribed_users(Export(spark, source_dir).report_rows())


def never_engaged_users(spark, source_dir):
    """Users sent mail who never opened or clicked."""
    return reports.never_engaged_users(Export(spark, source_dir).report_rows())


def campaign_target_vs_actual(spark, source_dir):
    """Planned against done events per looked-up campaign."""
    ex = Export(spark, source_dir)
    return reports.campaign_target_vs_actual(ex.campaigns_without_key(), ex.dim_campaign(), ex.report_rows())


def late_event_report(spark, source_dir):
    """Early, late and undated events per campaign."""
    ex = Export(spark, source_dir)
    return reports.late_event_report(ex.clean_events(), ex.campaigns_without_key())


def user_first_last_event(spark, source_dir):
    """First and last event per user number."""
    return reports.user_first_last_event(Export(spark, source_dir).clean_events())


def cohort_open_retention(spark, source_dir):
    """Monthly first-send cohorts and their open share by month offset."""
    return reports.cohort_open_retention(Export(spark, source_dir).clean_events())


def point_in_time_events(spark, source_dir):
    """Events with their user's attributes as of the event's date."""
    ex = Export(spark, source_dir)
    return history.point_in_time_events(ex.clean_events(), history.scd2_user_dimension(ex.raw("users")))


def engagement_cube(spark, source_dir):
    """Engagement by month, team, country and device, with all subtotals."""
    ex = Export(spark, source_dir)
    return audience.engagement_cube(ex.fact_rows(), ex.dim_marketing())


def mail_pressure_report(spark, source_dir):
    """Responses by the number of mails in the 30 days before."""
    return audience.mail_pressure_report(Export(spark, source_dir).clean_events())


def mailing_audience(spark, source_dir):
    """E-mail addresses that nobody unsubscribed."""
    ex = Export(spark, source_dir)
    return audience.mailing_audience(ex.raw("users"), ex.clean_users(), ex.clean_events())


def campaign_overlap_with(spark, source_dir, campaign_id="C1000000"):
    """Overlap of one campaign's clicking audience with all others."""
    return audience.campaign_overlap_with(Export(spark, source_dir).report_rows(), campaign_id)


def campaign_daily_funnel(spark, source_dir):
    """Users per funnel stage, campaign and day."""
    return reports.campaign_daily_funnel(Export(spark, source_dir).matched_events())


def journey_paths(spark, source_dir):
    """Orders in which recipients move through a campaign."""
    return audience.journey_paths(Export(spark, source_dir).clean_events())


def user_engagement_scores(spark, source_dir):
    """Recency, frequency and click scores of responding users."""
    return audience.user_engagement_scores(Export(spark, source_dir).clean_events())


def anonymous_event_export(spark, source_dir, output=None, secret=None):
    """The fact without people, written to ``output``; without a ``secret``, tokens change with every run."""
    output = output or scratch_path(spark, "anonymous-events")
    exported = audience.anonymous_events(Export(spark, source_dir).report_rows(), secret or secrets.token_hex(32))
    exported.write.mode("errorifexists").parquet(output)
    return spark.read.schema(exported.schema).parquet(output)


# -- parity, sketches, history, identity ----------------------------------------------

def fact_events_literal(spark, source_dir):
    """The fact exactly as the legacy load's joins and casts produced it."""
    ex = Export(spark, source_dir)
    users = literal.literal_user_lookup(ex.raw("users"), ex.dim_user(), ex.dim_country(), ex.dim_device())
    campaigns = literal.literal_campaign_lookup(ex.raw("campaigns"), ex.dim_campaign(), ex.dim_marketing())
    return literal.fact_events_literal(ex.events(), users, campaigns)


def approx_distinct_users_per_campaign(spark, source_dir):
    """Estimated distinct users per campaign."""
    return sketches.approx_distinct_users(Export(spark, source_dir).clean_events())


def response_time_percentiles(spark, source_dir):
    """Approximate response-day percentiles per type."""
    return sketches.response_time_percentiles(Export(spark, source_dir).report_rows())


def heavy_campaigns(spark, source_dir):
    """Campaigns with at least one percent of sent rows."""
    return sketches.heavy_campaigns(read_raw(spark, source_dir, "sent_events"))


def scd2_user_dimension(spark, source_dir):
    """Versioned user history."""
    return history.scd2_user_dimension(read_raw(spark, source_dir, "users"))


def user_identity_groups(spark, source_dir):
    """User ids grouped by shared e-mail."""
    return identity.user_identity_groups(read_raw(spark, source_dir, "users"))


# -- loads ----------------------------------------------------------------------------

def _raw_inputs(spark, source_dir):
    ex = Export(spark, source_dir)
    return ex.raw("users"), ex.raw("campaigns"), ex.feeds()


def warehouse_dir(spark):
    """Where loads store their tables unless told otherwise: one folder, so a rerun replaces them."""
    return f"{shared_dir(spark)}/warehouse"


def build_warehouse(spark, source_dir, warehouse=None):
    """Full load into the warehouse folder."""
    users, campaigns, feeds = _raw_inputs(spark, source_dir)
    return loads.build_warehouse(users, campaigns, feeds, warehouse or warehouse_dir(spark))


def load_user_dimensions(spark, source_dir, warehouse=None):
    """Users flow of the load."""
    return loads.load_user_dimensions(read_raw(spark, source_dir, "users"), warehouse or warehouse_dir(spark))


def load_campaign_dimensions(spark, source_dir, warehouse=None):
    """Campaign flow of the load."""
    return loads.load_campaign_dimensions(read_raw(spark, source_dir, "campaigns"), warehouse or warehouse_dir(spark))


def load_event_fact(spark, source_dir, warehouse=None):
    """Event flow of the load, after storing the dimensions it reads."""
    users, campaigns, feeds = _raw_inputs(spark, source_dir)
    warehouse = warehouse or warehouse_dir(spark)
    loads.load_user_dimensions(users, warehouse)
    loads.load_campaign_dimensions(campaigns, warehouse)
    return loads.load_event_fact(feeds, users, campaigns, warehouse)


# -- streaming ------------------------------------------------------------------------

def stream_dedup_events(spark, source_dir):
    """Streamed feeds without re-delivered copies; returns the output table."""
    out = scratch_path(spark, "stream-dedup")
    streams.dedup_events(streams.feed_streams(spark, source_dir), f"{out}/rows", f"{out}/checkpoint").awaitTermination()
    return streams.read_stream_output(spark, f"{out}/rows")


def stream_event_fact(spark, source_dir):
    """Streamed feeds resolved against stored lookups; returns the fact rows appended."""
    ex = Export(spark, source_dir)
    out = scratch_path(spark, "stream-fact")
    user_lookup, campaign_lookup = loads.cut_lineage(ex.user_lookup(), "user-lookup"), loads.cut_lineage(ex.campaign_lookup(), "campaign-lookup")
    queries = streams.event_fact(
        streams.feed_streams(spark, source_dir), user_lookup, campaign_lookup, f"{out}/fact", f"{out}/rejects", f"{out}/checkpoint")
    for q in queries:
        q.awaitTermination()
    return streams.read_stream_output(spark, f"{out}/fact")


def stream_daily_event_counts(spark, source_dir):
    """Running per-day counts over the streamed feeds; returns the current table."""
    out = scratch_path(spark, "stream-daily")
    for q in streams.daily_event_counts(streams.feed_streams(spark, source_dir), f"{out}/counts",
                                        f"{out}/checkpoint"):
        q.awaitTermination()
    return streams.read_daily_counts(spark, f"{out}/counts")


def stream_user_upsert(spark, source_dir):
    """User dimension kept current from streamed snapshots; returns the stored table."""
    out = scratch_path(spark, "stream-users")
    streams.user_upsert(streams.user_stream(spark, source_dir), f"{out}/warehouse",
                        f"{out}/checkpoint").awaitTermination()
    return loads.stored(spark, f"{out}/warehouse", "dim_user")


def stream_recipient_status(spark, source_dir):
    """How far each recipient got with each campaign, kept current from the streamed feeds."""
    out = scratch_path(spark, "stream-status")
    streams.recipient_status(streams.feed_streams(spark, source_dir), f"{out}/status", f"{out}/checkpoint").awaitTermination()
    return streams.read_recipient_status(spark, f"{out}/status")


def rejected_event_summary(spark, source_dir):
    """Rejected events per feed and reason."""
    return fact.rejected_summary(Export(spark, source_dir).resolved(extra=("feed",)))


def unsubscribe_propensity(spark, source_dir):
    """Learned unsubscribe score per user in the fact."""
    return propensity.unsubscribe_propensity(Export(spark, source_dir).report_rows())


def rejected_event_trend(spark, source_dir):
    """Events and rejects per feed and event month."""
    return fact.rejected_trend(Export(spark, source_dir).resolved(extra=("feed",)))


def user_key_collisions(spark, source_dir):
    """User keys shared by several user ids."""
    return quality.user_key_collisions(Export(spark, source_dir).dim_user())


def feed_type_mismatches(spark, source_dir):
    """Event types that disagree with the feed they arrived in."""
    return quality.feed_type_mismatches(Export(spark, source_dir).feeds())
