"""The event fact: every clean event resolved to its user and campaign keys.

``resolve_events`` matches each event once and labels it; the fact keeps the matched
rows and numbers them gap-free, the rejects keep the others with their reason, so
fact rows + rejected rows = events.  Events without a user id or a campaign id are set
aside before the joins: NULL keys never match, and shuffling them would send all of
them to one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.numbering import number_rows
from starmart.plans import duckdb_sql as q
from starmart.plans.lookups import CAMPAIGN_LOOKUP_CTE, USER_LOOKUP_CTE, users_by_number
from starmart.sources.schemas import FEEDS
from starmart.sources.store import tasks_for

UNKNOWN_USER = "unknown_user"
UNKNOWN_CAMPAIGN = "unknown_campaign"

EVENT_COLUMNS = (
    "campaign_id", "course_campaign_name", "user_id", "user_name", "campaign_date",
    "digital_marketing_team", "event_status", "event_type", "marketing_product",
    "user_response_time", "user_response_time_in_days",
)

FACT_COLUMNS = (
    "campaign_key", "user_key", "marketing_key", "country_key", "device_key", "user_id",
    "user_name", "user_country", "user_state", "user_device_type", "campaign_id",
    "course_campaign_name", "course_campaign_start_date", "course_campaign_end_date",
    "digital_marketing_team", "user_response_time_in_days", "event_type", "event_count",
    "campaign_year", "campaign_month", "campaign_date",
)

# Those that say something about the event's campaign.
CAMPAIGN_COLUMNS = (
    "campaign_key", "marketing_key", "campaign_id", "course_campaign_name", "course_campaign_start_date",
    "course_campaign_end_date", "digital_marketing_team", "campaign_year", "campaign_month", "campaign_date",
)

# NULL join keys never match; salting them spreads such rows over this many shuffle
# partitions instead of sending all of them to the one partition NULL hashes to.
NULL_KEY_SPREAD = 1024

# The events of one campaign meet it in up to so many tasks.
CAMPAIGN_SHARES = 8


def _lookup_columns(user_lookup: DataFrame, campaign_lookup: DataFrame) -> tuple[DataFrame, DataFrame]:
    users = users_by_number(user_lookup).select(
        *[F.col(c).alias(f"u_{c}") for c in ("user_number", "user_key", "country_key", "device_key",
                                              "user_name", "user_country", "user_state", "user_device_type")]
    )
    camps = campaign_lookup.select(*[F.col(c).alias(f"c_{c}") for c in campaign_lookup.columns])
    return users, camps


def dealt(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Rows dealt by ``keys`` over partitions that adaptive execution leaves apart.

    It merges partitions by their compressed size, and events compress so well that a merged one takes gigabytes once it is
    sorted or grouped.  There are ``spark.sql.shuffle.partitions``, or more if the files that the rows come from are large, so
    that a task's memory doesn't grow with them.
    """
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks_for(rows, least), *keys)


def salt_of(columns: Sequence[str]) -> Column:
    """A number of 1 to ``NULL_KEY_SPREAD`` made from a row's values, to spread rows without a key."""
    return (F.pmod(F.xxhash64(*columns), F.lit(NULL_KEY_SPREAD)) + 1).cast("int")


def keyless_salt() -> Column:
    """:func:`salt_of` an event without a user or a campaign, NULL for the others.

    Random numbers don't compress, and nearly all events have both keys: so the column costs hardly anything in a shuffle.
    """
    return F.when(F.col("user_id").isNull() | F.col("campaign_id").isNull(), salt_of(EVENT_COLUMNS))


def salted(key: Column, salt: Column) -> Column:
    """Join key (key, 0) for a present key, (NULL, salt) for a missing one."""
    return F.struct(key.alias("key"), F.when(key.isNull(), salt).otherwise(F.lit(0)).alias("salt"))


def _with_campaigns(rows: DataFrame, camps: DataFrame, salt: Column, how: str = "inner") -> DataFrame:
    """Rows joined to their campaigns, in partitions of their own (:func:`dealt`).

    A campaign that holds many of the rows is split by ``salt`` into ``CAMPAIGN_SHARES``; rows without one spread over all values.
    """
    share = F.when(F.col("campaign_id").isNull(), salt).otherwise(F.pmod(salt, F.lit(CAMPAIGN_SHARES)))
    camps = camps.withColumn("_c_share", F.explode(F.sequence(F.lit(0), F.lit(CAMPAIGN_SHARES - 1))))
    same = (F.col("campaign_id") == F.col("c_campaign_id")) & (F.col("_share") == F.col("_c_share"))
    return dealt(rows.withColumn("_share", share), "campaign_id", "_share").join(camps, same, how).drop("_share", "_c_share")


def resolve_events(clean_events: DataFrame, user_lookup: DataFrame, campaign_lookup: DataFrame,
                   extra: tuple[str, ...] = ()) -> DataFrame:
    """Each event with its lookup columns (prefixed ``u_`` / ``c_``) and ``reject_reason``.

    ``reject_reason`` is NULL for a matched event, else 'unknown_user' (NULL id, or no
    lookup row with that number) before 'unknown_campaign'.  ``extra`` names further
    event columns to carry along (such as the source feed).  One pass of two left
    joins; events whose key is NULL are salted so they spread over many tasks.
    """
    users, camps = _lookup_columns(user_lookup, campaign_lookup)
    # The salt is a column of its own, so that the joins shuffle only what the result needs.
    events = clean_events.select(*EVENT_COLUMNS, *extra, keyless_salt().alias("_salt"))
    by_campaign = _with_campaigns(events, camps, F.coalesce("_salt", salt_of(["user_id"])), "left")
    user = salted(F.col("user_id"), F.col("_salt"))
    resolved = dealt(by_campaign, user).join(users, user == salted(F.col("u_user_number"), F.lit(0)), "left")
    reason = (
        F.when(F.col("u_user_number").isNull(), F.lit(UNKNOWN_USER))
        .when(F.col("c_campaign_id").isNull(), F.lit(UNKNOWN_CAMPAIGN))
    )
    return resolved.drop("_salt").withColumn("reject_reason", reason)


def match_events(clean_events: DataFrame, user_lookup: DataFrame, campaign_lookup: DataFrame) -> DataFrame:
    """The matched events only, by inner joins, in the shape of :func:`resolve_events`.

    Inner joins let Spark drop NULL keys before the shuffle, so this is the cheaper
    path when the rejects are not needed.

    Both shuffles keep all their partitions (:func:`dealt`), and what is then grouped by user stays where it is.
    """
    users, camps = _lookup_columns(user_lookup, campaign_lookup)
    events = clean_events.select(*EVENT_COLUMNS).where("campaign_id is not null and user_id is not null")
    known = dealt(_with_campaigns(events, camps, salt_of(["user_id"])), "user_id")
    matched = known.join(users, F.col("user_id") == F.col("u_user_number"))
    return matched.withColumn("reject_reason", F.lit(None).cast("string"))


def _campaign_columns() -> dict[str, Column]:
    """The fact's columns that come from an event's campaign, over lookup columns prefixed ``c_``."""
    start = F.col("c_course_campaign_start_date")
    same = ("campaign_key", "marketing_key", "course_campaign_name", "course_campaign_start_date", "course_campaign_end_date", "digital_marketing_team")
    return {c: F.col(f"c_{c}") for c in same} | {
        "campaign_year": F.year(start), "campaign_month": F.month(start), "campaign_date": F.dayofmonth(start)}


def fact_rows(resolved: DataFrame) -> DataFrame:
    """The matched events as fact rows, without the fact key."""
    made = _campaign_columns() | {"event_count": F.col("event_status")} | {
        c: F.col(f"u_{c}") for c in ("user_key", "country_key", "device_key", "user_name", "user_country", "user_state", "user_device_type")}
    return resolved.where(F.col("reject_reason").isNull()).select(*[made.get(c, F.col(c)).alias(c) for c in FACT_COLUMNS])


def restated_campaigns(rows: DataFrame, campaign_lookup: DataFrame) -> DataFrame:
    """Fact rows with what ``campaign_lookup`` says about their campaigns now.

    ``known`` tells whether it has the row's campaign, ``restated`` whether a column changed.
    """
    made = _campaign_columns()
    camps = campaign_lookup.select(*[F.col(c).alias(f"c_{c}") for c in campaign_lookup.columns])
    found = _with_campaigns(rows, camps, salt_of(rows.columns), "left")
    changed = ~reduce(and_, [F.col(c).eqNullSafe(new) for c, new in made.items()])
    return found.select(*[made.get(c, F.col(c)).alias(c) for c in rows.columns], F.col("c_campaign_id").isNotNull().alias("known"), changed.alias("restated"))


def rejected_rows(resolved: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The events that give no fact row, with all event columns and the reason."""
    return resolved.where(F.col("reject_reason").isNotNull()).select(*EVENT_COLUMNS, *extra, "reject_reason")


def fact_order(columns=FACT_COLUMNS) -> list[Column]:
    """Fact key order: campaign id text, user id, then the other columns; NULL last."""
    rest = [c for c in columns if c not in ("campaign_id", "user_id")]
    return [F.col(c).asc_nulls_last() for c in ("campaign_id", "user_id", *rest)]


def number_fact(rows: DataFrame, start: int = 1, from_files: bool = False) -> DataFrame:
    """Fact rows with ``fact_key`` = start, start + 1, ... in fact key order; ``from_files`` as in :func:`number_rows`."""
    return number_rows(rows, fact_order(rows.columns), "fact_key", start=start, from_files=from_files)


def first_fact_rows(rows: DataFrame, n: int) -> DataFrame:
    """The first ``n`` fact rows with their keys; every task keeps ``n`` rows, and nothing is written."""
    first = rows.orderBy(*fact_order(rows.columns)).limit(n)
    key = F.row_number().over(Window.orderBy(*fact_order(rows.columns))).cast("bigint")
    return first.select(key.alias("fact_key"), *rows.columns)


def fact_events(clean_events: DataFrame, user_lookup: DataFrame, campaign_lookup: DataFrame) -> DataFrame:
    """The conformed fact: at most one row per event, numbered 1..n."""
    return number_fact(fact_rows(match_events(clean_events, user_lookup, campaign_lookup)))


def rejected_events(clean_events: DataFrame, user_lookup: DataFrame, campaign_lookup: DataFrame) -> DataFrame:
    """Every event the fact drops, with 'unknown_user' or 'unknown_campaign'."""
    return rejected_rows(resolve_events(clean_events, user_lookup, campaign_lookup))


FACT_SELECT = """c.campaign_key, u.user_key, c.marketing_key, u.country_key, u.device_key, e.user_id,
    u.user_name, u.user_country, u.user_state, u.user_device_type, e.campaign_id,
    c.course_campaign_name, c.course_campaign_start_date, c.course_campaign_end_date,
    c.digital_marketing_team, e.user_response_time_in_days, e.event_type, e.event_status AS event_count,
    CAST(year(c.course_campaign_start_date) AS INTEGER) AS campaign_year,
    CAST(month(c.course_campaign_start_date) AS INTEGER) AS campaign_month,
    CAST(day(c.course_campaign_start_date) AS INTEGER) AS campaign_date"""

RESOLVED_CTE = f"""{q.CLEAN_EVENTS_CTE},
{USER_LOOKUP_CTE},
{CAMPAIGN_LOOKUP_CTE},
users_by_number AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_number ORDER BY user_id) AS rn
    FROM (SELECT *, {q.int_sql('user_id')} AS user_number FROM user_lookup) WHERE user_number IS NOT NULL)
  WHERE rn = 1)"""

FACT_ROWS_CTE = f"""{RESOLVED_CTE},
fact_rows AS (
  SELECT {FACT_SELECT}
  FROM clean_events e
  JOIN users_by_number u ON e.user_id = u.user_number
  JOIN campaign_lookup c ON e.campaign_id = c.campaign_id)"""

_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in ("campaign_id", "user_id") + tuple(
    c for c in FACT_COLUMNS if c not in ("campaign_id", "user_id")))

FACT_EVENTS_CTE = f"""{FACT_ROWS_CTE},
fact_events AS (SELECT row_number() OVER (ORDER BY {_ORDER}) AS fact_key, * FROM fact_rows)"""

FACT_EVENTS_SQL = f"WITH {FACT_EVENTS_CTE} SELECT * FROM fact_events"

REJECTED_EVENTS_SQL = f"""WITH {RESOLVED_CTE}
SELECT e.*, CASE WHEN u.user_number IS NULL THEN '{UNKNOWN_USER}' ELSE '{UNKNOWN_CAMPAIGN}' END AS reject_reason
FROM clean_events e
LEFT JOIN users_by_number u ON e.user_id = u.user_number
LEFT JOIN campaign_lookup c ON e.campaign_id = c.campaign_id
WHERE u.user_number IS NULL OR c.campaign_id IS NULL"""


def rejected_summary(resolved: DataFrame, feed: str = "feed") -> DataFrame:
    """Rejected rows per (feed, reason) and their share of the feed's rows.

    ``resolved`` is :func:`resolve_events` output carrying the ``feed`` column.  Feed
    totals and rejects come from one grouped pass; reasons with no row are left out.
    """
    reason = F.col("reject_reason")
    per_feed = resolved.groupBy(feed).agg(
        F.count(F.lit(1)).alias("_total"),
        F.count_if(reason == UNKNOWN_USER).alias("_users"),
        F.count_if(reason == UNKNOWN_CAMPAIGN).alias("_campaigns"),
    )
    long = per_feed.select(
        feed, "_total",
        F.stack(F.lit(2), F.lit(UNKNOWN_USER), F.col("_users"), F.lit(UNKNOWN_CAMPAIGN), F.col("_campaigns"))
        .alias("reject_reason", "rejected"),
    )
    return long.where(F.col("rejected") > 0).select(
        feed, "reject_reason", "rejected", (F.col("rejected") / F.col("_total")).alias("share"))


def rejected_trend(resolved: DataFrame, feed: str = "feed") -> DataFrame:
    """Events and rejects per feed and event month (NULL month for undated events).

    Shows whether matching degrades over time: ``rejected`` counts both reasons,
    ``unknown_users`` and ``unknown_campaigns`` split them, ``share`` is rejected / events.
    """
    reason = F.col("reject_reason")
    month = F.trunc("campaign_date", "month").alias("event_month")
    per_month = resolved.groupBy(feed, month).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(reason.isNotNull()).alias("rejected"),
        F.count_if(reason == UNKNOWN_USER).alias("unknown_users"),
        F.count_if(reason == UNKNOWN_CAMPAIGN).alias("unknown_campaigns"),
    )
    return per_month.withColumn("share", F.col("rejected") / F.col("events"))


def _summary_sql() -> str:
    tagged = " UNION ALL ".join(f"SELECT *, '{f}' AS feed FROM {f}" for f in FEEDS)
    events = q.CLEAN_EVENTS_CTE.replace(q.FEED_UNION, f"({tagged})").replace(
        "user_response_time_in_days\n  FROM", "user_response_time_in_days, feed\n  FROM").replace(
        "AS user_response_time\n    FROM", "AS user_response_time, feed\n    FROM")
    resolved = RESOLVED_CTE.replace(q.CLEAN_EVENTS_CTE, events)
    return f"""WITH {resolved},
totals AS (SELECT feed, count(*) AS total FROM clean_events GROUP BY feed)
SELECT e.feed, CASE WHEN u.user_number IS NULL THEN '{UNKNOWN_USER}' ELSE '{UNKNOWN_CAMPAIGN}' END AS reject_reason,
  count(*) AS rejected, count(*) / any_value(t.total) AS share
FROM clean_events e
LEFT JOIN users_by_number u ON e.user_id = u.user_number
LEFT JOIN campaign_lookup c ON e.campaign_id = c.campaign_id
JOIN totals t ON t.feed = e.feed
WHERE u.user_number IS NULL OR c.campaign_id IS NULL
GROUP BY 1, 2"""


REJECTED_EVENT_SUMMARY_SQL = _summary_sql()


def _trend_sql() -> str:
    summary = _summary_sql()
    head = summary[:summary.index("totals AS (")].rstrip().rstrip(",")
    return f"""{head}
SELECT e.feed, CAST(date_trunc('month', e.campaign_date) AS DATE) AS event_month, count(*) AS events,
  count(*) FILTER (WHERE u.user_number IS NULL OR c.campaign_id IS NULL) AS rejected,
  count(*) FILTER (WHERE u.user_number IS NULL) AS unknown_users,
  count(*) FILTER (WHERE u.user_number IS NOT NULL AND c.campaign_id IS NULL) AS unknown_campaigns,
  count(*) FILTER (WHERE u.user_number IS NULL OR c.campaign_id IS NULL) / count(*) AS share
FROM clean_events e
LEFT JOIN users_by_number u ON e.user_id = u.user_number
LEFT JOIN campaign_lookup c ON e.campaign_id = c.campaign_id
GROUP BY 1, 2"""


REJECTED_EVENT_TREND_SQL = _trend_sql()

FACT_ROWS_SQL = f"WITH {FACT_ROWS_CTE} SELECT * FROM fact_rows"

PREVIEW_ROWS_SQL = f"WITH {FACT_EVENTS_CTE} SELECT * FROM fact_events WHERE fact_key <= 10"
