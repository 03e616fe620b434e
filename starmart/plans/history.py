"""User history: slowly changing versions and incremental upserts of the user dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import int_text
from starmart.operators.dedup import tie_breakers
from starmart.plans import duckdb_sql as q
from starmart.plans.cleaning import clean_users, keep_latest
from starmart.plans.dimensions import dim_user
from starmart.plans.fact import salt_of, salted

TRACKED = ("user_name", "user_email", "user_country", "user_state", "user_timezone", "user_device_type")


def scd2_user_dimension(users: DataFrame) -> DataFrame:
    """One row per run of unchanged attributes per user id, with validity and current flag.

    Snapshots are ordered by activity (ties by the other columns); a version starts at
    the first snapshot and wherever a tracked attribute differs from the previous one
    (NULL equals NULL).  Both windows share one partitioning, so this is one shuffle.
    """
    snaps = users.where(F.col("user_id").isNotNull() & F.col("user_last_activity").isNotNull()).distinct()
    order = [F.col("user_last_activity").asc(), *tie_breakers(snaps, ["user_id", "user_last_activity"])]
    by_user = Window.partitionBy("user_id").orderBy(*order)
    changed = F.lit(False)
    for c in TRACKED:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(by_user))
    starts = snaps.withColumn("_start", F.lag("user_id").over(by_user).isNull() | changed).where("_start")
    by_version = Window.partitionBy("user_id").orderBy("user_last_activity", *[F.col(c).asc_nulls_last() for c in TRACKED])
    versions = starts.select(
        "user_id",
        F.row_number().over(by_version).alias("version"),
        *TRACKED,
        F.col("user_last_activity").cast("bigint").alias("valid_from"),
        F.lead("user_last_activity").over(by_version).cast("bigint").alias("valid_to"),
    )
    return versions.withColumn("is_current", F.col("valid_to").isNull())


AS_OF_COLUMNS = ("version", "user_country", "user_state", "user_timezone", "user_device_type", "is_current")
_BEFORE_ALL = "0001-01-01"


def point_in_time_events(clean_events: DataFrame, versions: DataFrame) -> DataFrame:
    """Every event with its user's attributes as they were on the event's date.

    ``versions`` is :func:`scd2_user_dimension`.  The latest version that began on or before the day (UTC) applies, the
    first one to earlier and undated events.  Several ids of one number count as the smallest text.

    An as-of join: what applies depends on the user and the day alone, so the days on which a user has events are
    merged with the user's versions in one sorted pass.  However many events a user has, that is at most
    one row a day.  The events then meet their day by an equality, which adaptive execution can split.
    """
    numbered = versions.withColumn("_user", int_text("user_id")).where(F.col("_user").isNotNull())
    numbered = numbered.withColumn("_first_id", F.min("user_id").over(Window.partitionBy("_user"))).where("user_id = _first_id")
    began = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("valid_from") / 86400).cast("int"))
    starts = numbered.select(
        "_user", F.when(F.col("version") == 1, F.lit(_BEFORE_ALL).cast("date")).otherwise(began).alias("_day"), F.struct(*AS_OF_COLUMNS).alias("_as_of"))

    day = F.coalesce("campaign_date", F.lit(_BEFORE_ALL).cast("date"))
    asked = clean_events.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("_user"), day.alias("_day")).distinct()
    merged = starts.unionByName(asked.withColumn("_as_of", F.lit(None).cast(starts.schema["_as_of"].dataType)))
    so_far = Window.partitionBy("_user").orderBy("_day", F.col("_as_of.version").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    known = merged.select("_user", "_day", F.col("_as_of").isNull().alias("_asked"), F.last("_as_of", ignorenulls=True).over(so_far).alias("_as_of")).where(
        F.col("_asked") & F.col("_as_of").isNotNull())

    # A column of its own: the join then shuffles only what the result needs.
    events = clean_events.withColumns({"_event_day": day, "_salt": salt_of(clean_events.columns)})
    joined = events.join(
        known, (salted(F.col("user_id"), F.col("_salt")) == salted(F.col("_user"), F.lit(0))) & (F.col("_event_day") == F.col("_day")), "left")
    return joined.select(
        "campaign_id", "user_id", "campaign_date", "event_type", "event_status", "user_response_time_in_days",
        *[F.col(f"_as_of.{c}").alias(c) for c in AS_OF_COLUMNS])


def merge_latest(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Latest snapshot per user id after adding ``batch`` to the stored latest snapshots.

    Only the newest snapshot per id can matter to the dimension, so the stored state is
    one row per id and the merge is a top-1 over state plus batch.  Merging the same
    batch again changes nothing.
    """
    return keep_latest(current.unionByName(batch))


def dimension_from_latest(latest: DataFrame) -> DataFrame:
    """The user dimension of a latest-snapshot table (incomplete users removed)."""
    return dim_user(clean_users(latest))


_ORDER = "user_last_activity, " + ", ".join(f"{c} ASC NULLS LAST" for c in TRACKED)
_CHANGED = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in TRACKED)

SCD2_USER_DIMENSION_SQL = f"""WITH snaps AS (
  SELECT DISTINCT * FROM users WHERE user_id IS NOT NULL AND user_last_activity IS NOT NULL),
flagged AS (
  SELECT *, (lag(user_id) OVER w IS NULL) OR {_CHANGED} AS is_start
  FROM snaps WINDOW w AS (PARTITION BY user_id ORDER BY {_ORDER}))
SELECT user_id, CAST(row_number() OVER v AS INTEGER) AS version, {', '.join(TRACKED)},
  CAST(user_last_activity AS BIGINT) AS valid_from, CAST(lead(user_last_activity) OVER v AS BIGINT) AS valid_to,
  lead(user_last_activity) OVER v IS NULL AS is_current
FROM flagged WHERE is_start
WINDOW v AS (PARTITION BY user_id ORDER BY {_ORDER})"""

POINT_IN_TIME_EVENTS_SQL = f"""WITH {q.CLEAN_EVENTS_CTE},
versions AS (SELECT *, DATE '1970-01-01' + CAST(floor(valid_from / 86400) AS INTEGER) AS began FROM ({SCD2_USER_DIMENSION_SQL})),
ids AS (SELECT {q.int_sql('user_id')} AS number, min(user_id) AS id FROM versions GROUP BY 1),
resolved AS (
  SELECT e.*, i.id, greatest(1, (SELECT count(*) FROM versions v WHERE v.user_id = i.id AND v.began <= e.campaign_date)) AS applies
  FROM clean_events e LEFT JOIN ids i ON i.number = e.user_id)
SELECT r.campaign_id, r.user_id, r.campaign_date, r.event_type, r.event_status, r.user_response_time_in_days,
  v.version, v.user_country, v.user_state, v.user_timezone, v.user_device_type, v.is_current
FROM resolved r LEFT JOIN versions v ON v.user_id = r.id AND v.version = r.applies"""
