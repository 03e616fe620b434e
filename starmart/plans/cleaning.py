"""Cleaning: typed, deduplicated views of the raw exports.

* users: one current snapshot per user id, then the required columns (id, device,
  state).  The order matters: a user whose latest snapshot is incomplete disappears
  even if an older snapshot is complete.
* campaigns: typed counters and dates, one row per (id, name) with the earliest start
  (an unparseable start sorts first), then the id is required.
* events: the four feeds as one typed table with the response time in days; no row is
  removed here, the fact step accounts for every event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import concat_key, int_text, mdy_date, response_days
from starmart.operators.dedup import keep_first, require_not_null
from starmart.plans import duckdb_sql as q
from starmart.sources.readers import union_feeds

USER_REQUIRED = ("user_id", "user_device_type", "user_state")
CAMPAIGN_DURATION_DAYS = 14


def union_events(feeds) -> DataFrame:
    """All rows of the four feeds by column name, repeats kept."""
    return union_feeds(feeds)


def keep_latest(users: DataFrame) -> DataFrame:
    """Latest raw snapshot per exact user id text (NULL ids form one group).

    Highest activity wins, NULL lowest; ties go to the other columns ascending, NULL last.
    """
    return keep_first(users, ["user_id"], [F.col("user_last_activity").desc_nulls_last()])


def require_user_columns(users: DataFrame) -> DataFrame:
    """Snapshots that carry a user id, a device type and a state."""
    return require_not_null(users, USER_REQUIRED)


def clean_users(users: DataFrame) -> DataFrame:
    """One current row per user id, dropped if that row lacks id, device or state."""
    return require_user_columns(keep_latest(users)).drop("user_last_activity")


def typed_campaigns(campaigns: DataFrame) -> DataFrame:
    """Campaign rows with their text key, int counters and parsed dates."""
    return campaigns.select(
        concat_key("campaign_id", "course_campaign_name").alias("campaign_key"),
        "campaign_id",
        "course_campaign_name",
        "campaign_agenda",
        "campaign_category",
        *[
            int_text(c, "int").alias(c)
            for c in ("campaign_agenda_sent", "campaign_agenda_open",
                      "campaign_agenda_click", "campaign_agenda_unsubscribe")
        ],
        "digital_marketing_team",
        mdy_date("course_campaign_start_date").alias("campaign_start_date"),
        mdy_date("course_campaign_end_date").alias("campaign_end_date"),
        "marketing_product",
    )


def keep_earliest(campaigns: DataFrame) -> DataFrame:
    """One typed row per (campaign id, name), NULLs as values: earliest start, NULL first.

    An unparseable start therefore wins; ties go to the other columns ascending, NULL last.
    """
    return keep_first(
        typed_campaigns(campaigns),
        ["campaign_id", "course_campaign_name"],
        [F.col("campaign_start_date").asc_nulls_first()],
    )


def clean_campaigns(campaigns: DataFrame) -> DataFrame:
    """One typed row per (campaign id, name): earliest start, NULL first; id required."""
    return require_not_null(keep_earliest(campaigns), ["campaign_id"])


def clean_events(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed events: bigint user id and response time, int status, parsed date, days.

    ``keep`` names extra columns (such as the source feed) to pass through unchanged.
    """
    typed = events.select(
        "campaign_id",
        "course_campaign_name",
        int_text("user_id").alias("user_id"),
        "user_name",
        mdy_date("campaign_date").alias("campaign_date"),
        "digital_marketing_team",
        int_text("event_status", "int").alias("event_status"),
        "event_type",
        "marketing_product",
        int_text("user_response_time").alias("user_response_time"),
        *keep,
    )
    return typed.withColumn("user_response_time_in_days", response_days("user_response_time"))


def filter_campaign_duration(clean: DataFrame, days: int = CAMPAIGN_DURATION_DAYS) -> DataFrame:
    """Opt-in rule: clean campaigns that end exactly ``days`` calendar days after they start."""
    return clean.where(F.datediff("campaign_end_date", "campaign_start_date") == days)


def first_touch(clean: DataFrame) -> DataFrame:
    """Each user's earliest event per campaign (a NULL date wins), ties on the other columns."""
    known = clean.where(F.col("user_id").isNotNull() & F.col("campaign_id").isNotNull())
    return keep_first(known, ["campaign_id", "user_id"], [F.col("campaign_date").asc_nulls_first()])


# What each plan returns, stated in DuckDB SQL over the raw tables.
UNION_EVENTS_SQL = f"SELECT * FROM {q.FEED_UNION}"

KEEP_LATEST_SQL = f"""SELECT {', '.join(q.USERS_COLS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY user_last_activity DESC NULLS LAST,
    {q.ties(q.USERS_COLS, ('user_id',))}) AS rn FROM users) WHERE rn = 1"""

REQUIRE_USER_COLUMNS_SQL = (
    "SELECT * FROM users WHERE user_id IS NOT NULL AND user_device_type IS NOT NULL "
    "AND user_state IS NOT NULL"
)

CLEAN_USERS_SQL = f"WITH {q.CLEAN_USERS_CTE} SELECT * FROM clean_users"

CLEAN_CAMPAIGNS_SQL = f"WITH {q.CLEAN_CAMPAIGNS_CTE} SELECT * FROM clean_campaigns"

KEEP_EARLIEST_SQL = f"""WITH {q.CLEAN_CAMPAIGNS_CTE.split(',' + chr(10) + 'clean_campaigns AS')[0]}
SELECT {', '.join(q.CAMPAIGN_COLS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY campaign_id, course_campaign_name
    ORDER BY campaign_start_date ASC NULLS FIRST,
    {q.ties(q.CAMPAIGN_COLS, ('campaign_id', 'course_campaign_name'))}) AS rn
  FROM typed_campaigns) WHERE rn = 1"""

CLEAN_EVENTS_SQL = f"WITH {q.CLEAN_EVENTS_CTE} SELECT * FROM clean_events"

CAMPAIGN_DURATION_SQL = (
    f"WITH {q.CLEAN_CAMPAIGNS_CTE} SELECT * FROM clean_campaigns "
    f"WHERE campaign_end_date - campaign_start_date = {CAMPAIGN_DURATION_DAYS}"
)

EVENT_COLS = (
    "campaign_id", "course_campaign_name", "user_id", "user_name", "campaign_date",
    "digital_marketing_team", "event_status", "event_type", "marketing_product",
    "user_response_time", "user_response_time_in_days",
)

FIRST_TOUCH_SQL = f"""WITH {q.CLEAN_EVENTS_CTE}
SELECT {', '.join(EVENT_COLS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY campaign_id, user_id ORDER BY campaign_date ASC NULLS FIRST,
    {q.ties(EVENT_COLS, ('campaign_id', 'user_id'))}) AS rn
  FROM clean_events WHERE user_id IS NOT NULL AND campaign_id IS NOT NULL) WHERE rn = 1"""

DISTINCT_EVENTS_SQL = f"SELECT DISTINCT * FROM {q.FEED_UNION}"
