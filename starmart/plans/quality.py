"""Data-quality views of the raw exports: how each text parses, what is missing,
what is repeated, and where the keys of clean users and campaigns conflict.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import event_kind, int_text, mdy_date, response_days, second_token
from starmart.operators import profile
from starmart.plans import duckdb_sql as q
from starmart.plans.dimensions import DIM_COUNTRY_SQL
from starmart.sources.schemas import EVENT_KINDS, EVENTS_SCHEMA, FEEDS, RAW_TABLES

COUNTER_COLUMNS = (
    "campaign_agenda_sent", "campaign_agenda_open", "campaign_agenda_click", "campaign_agenda_unsubscribe",
)
DATE_COLUMNS = ("course_campaign_start_date", "course_campaign_end_date")
EVENT_RAW_COLUMNS = tuple(EVENTS_SCHEMA.names)


def _distinct_texts(df: DataFrame, cols) -> DataFrame:
    parts = [df.select(F.col(c).alias("raw_text")) for c in cols]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def response_days_map(events: DataFrame) -> DataFrame:
    """Each distinct raw response-time text with its milliseconds and rounded days."""
    texts = _distinct_texts(events, ["user_response_time"])
    ms = int_text("raw_text")
    return texts.select("raw_text", ms.alias("response_ms"), response_days(ms).alias("response_days"))


def campaign_dates_map(campaigns: DataFrame) -> DataFrame:
    """Each distinct raw start or end date text with its parsed date."""
    return _distinct_texts(campaigns, DATE_COLUMNS).select("raw_text", mdy_date("raw_text").alias("parsed_date"))


def campaign_counters_map(campaigns: DataFrame) -> DataFrame:
    """Each distinct raw planned-counter text with its int value."""
    return _distinct_texts(campaigns, COUNTER_COLUMNS).select("raw_text", int_text("raw_text", "int").alias("value"))


def marketing_place_map(campaigns: DataFrame) -> DataFrame:
    """Each distinct raw team text with its upper-cased team and place token."""
    texts = _distinct_texts(campaigns, ["digital_marketing_team"])
    return texts.select("raw_text", F.upper("raw_text").alias("marketing_team"),
                        second_token(F.upper("raw_text")).alias("marketing_place"))


def campaign_date_parts(clean_campaigns: DataFrame) -> DataFrame:
    """Year, month and day of each clean campaign's start (NULL if the start is NULL)."""
    start = F.col("campaign_start_date")
    return clean_campaigns.select("campaign_id", "course_campaign_name", F.year(start).alias("start_year"),
                                  F.month(start).alias("start_month"), F.dayofmonth(start).alias("start_day"))


def data_quality(raw: Mapping[str, DataFrame]) -> DataFrame:
    """NULL and unparseable counts of every raw column the cleaning parses."""
    parts = [
        profile.parse_failures("users", raw["users"], {"user_id": int_text("user_id")}),
        profile.parse_failures("campaigns", raw["campaigns"], {
            **{c: int_text(c, "int") for c in COUNTER_COLUMNS},
            **{c: mdy_date(c) for c in DATE_COLUMNS},
        }),
    ]
    for feed in FEEDS:
        parts.append(profile.parse_failures(feed, raw[feed], {
            "user_id": int_text("user_id"),
            "event_status": int_text("event_status", "int"),
            "campaign_date": mdy_date("campaign_date"),
            "user_response_time": int_text("user_response_time"),
        }))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def campaign_name_conflicts(clean_campaigns: DataFrame) -> DataFrame:
    """Campaign ids with two or more clean rows, and the name the campaign lookup keeps.

    The kept name follows the lookup's rule (earliest start, NULL last, then name, NULL
    last), computed as the minimum of a struct so it is one partial aggregation.
    """
    order = F.struct(
        F.col("campaign_start_date").isNull(), F.col("campaign_start_date"),
        F.col("course_campaign_name").isNull(), F.col("course_campaign_name"),
    )
    per_id = clean_campaigns.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("names"), F.min(order).alias("_first")
    )
    return per_id.where(F.col("names") >= 2).select(
        "campaign_id", "names", F.col("_first").getField("course_campaign_name").alias("kept_name")
    )


def user_id_conflicts(clean_users: DataFrame) -> DataFrame:
    """User numbers written with several id texts ('7', '007') and the text the fact keeps."""
    numbered = clean_users.select("user_id", int_text("user_id").alias("user_number")).where(
        F.col("user_number").isNotNull()
    )
    per_number = numbered.groupBy("user_number").agg(
        F.count_distinct("user_id").alias("id_texts"), F.min("user_id").alias("kept_id")
    )
    return per_number.where(F.col("id_texts") >= 2)


def state_timezone_conflicts(dim_country: DataFrame) -> DataFrame:
    """(country, state) pairs with several dimension rows and their sorted zones."""
    per_state = dim_country.groupBy("user_country", "user_state").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("country_key").alias("country_key"),
        F.array_sort(F.collect_set("user_timezone")).alias("zones"),
    )
    return per_state.where(F.col("_rows") >= 2).select("user_country", "user_state", "country_key", "zones")


def _distinct_sql(table: str, cols) -> str:
    return "(" + " UNION ".join(f"SELECT {c} AS raw_text FROM {table}" for c in cols) + ")"


RESPONSE_DAYS_SQL = f"""SELECT raw_text, ms AS response_ms, {q.days_sql('ms')} AS response_days
FROM (SELECT raw_text, {q.int_sql('raw_text')} AS ms FROM (SELECT DISTINCT user_response_time AS raw_text FROM {q.FEED_UNION}))"""

PARSE_CAMPAIGN_DATES_SQL = f"""SELECT raw_text, {q.date_sql('raw_text')} AS parsed_date
FROM {_distinct_sql('campaigns', DATE_COLUMNS)}"""

CAMPAIGN_COUNTERS_SQL = f"""SELECT raw_text, {q.int_sql('raw_text', 'INTEGER')} AS value
FROM {_distinct_sql('campaigns', COUNTER_COLUMNS)}"""

MARKETING_PLACE_SQL = """SELECT raw_text, upper(raw_text) AS marketing_team,
  string_split(upper(raw_text), '_')[2] AS marketing_place
FROM (SELECT DISTINCT digital_marketing_team AS raw_text FROM campaigns)"""

CAMPAIGN_DATE_PARTS_SQL = f"""WITH {q.CLEAN_CAMPAIGNS_CTE}
SELECT campaign_id, course_campaign_name, CAST(year(campaign_start_date) AS INTEGER) AS start_year,
  CAST(month(campaign_start_date) AS INTEGER) AS start_month, CAST(day(campaign_start_date) AS INTEGER) AS start_day
FROM clean_campaigns"""


def _quality_sql(table: str, parsed: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({e}) IS NULL) AS bad_count FROM {table}"
        for c, e in parsed.items()
    )


DATA_QUALITY_REPORT_SQL = " UNION ALL ".join(
    [_quality_sql("users", {"user_id": q.int_sql("user_id")}),
     _quality_sql("campaigns", {**{c: q.int_sql(c, "INTEGER") for c in COUNTER_COLUMNS},
                                **{c: q.date_sql(c) for c in DATE_COLUMNS}})]
    + [_quality_sql(feed, {"user_id": q.int_sql("user_id"), "event_status": q.int_sql("event_status", "INTEGER"),
                           "campaign_date": q.date_sql("campaign_date"),
                           "user_response_time": q.int_sql("user_response_time")}) for feed in FEEDS]
)

CAMPAIGN_NAME_CONFLICTS_SQL = f"""WITH {q.CLEAN_CAMPAIGNS_CTE}
SELECT campaign_id, count(*) AS names, any_value(course_campaign_name) FILTER (WHERE rn = 1) AS kept_name
FROM (SELECT *, row_number() OVER (PARTITION BY campaign_id
        ORDER BY campaign_start_date ASC NULLS LAST, course_campaign_name ASC NULLS LAST) AS rn
      FROM clean_campaigns)
GROUP BY campaign_id HAVING count(*) >= 2"""

USER_ID_CONFLICTS_SQL = f"""WITH {q.CLEAN_USERS_CTE}
SELECT user_number, count(DISTINCT user_id) AS id_texts, min(user_id) AS kept_id
FROM (SELECT user_id, {q.int_sql('user_id')} AS user_number FROM clean_users) WHERE user_number IS NOT NULL
GROUP BY user_number HAVING count(DISTINCT user_id) >= 2"""

STATE_TIMEZONE_CONFLICTS_SQL = f"""WITH dim_country AS ({DIM_COUNTRY_SQL})
SELECT user_country, user_state, min(country_key) AS country_key,
  list_sort(list_distinct(list(user_timezone) FILTER (WHERE user_timezone IS NOT NULL))) AS zones
FROM dim_country GROUP BY user_country, user_state HAVING count(*) >= 2"""

DUPLICATE_EVENT_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, sum(n) AS row_count, count(*) AS distinct_rows,
  sum(n) - count(*) AS extra_copies, count(*) FILTER (WHERE n > 1) AS repeated_rows
FROM (SELECT count(*) AS n FROM {feed} GROUP BY {', '.join(EVENT_RAW_COLUMNS)})""" for feed in FEEDS
)


def _null_profile_sql() -> str:
    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM {t}"
        for t, schema in RAW_TABLES.items() for c in schema.names
    )


NULL_PROFILE_SQL = _null_profile_sql()


def user_key_collisions(dim_user: DataFrame) -> DataFrame:
    """User keys shared by several user ids, as '<id>_<name>' allows ('1_2' + '3', '1' + '2_3')."""
    per_key = dim_user.groupBy("user_key").agg(
        F.count(F.lit(1)).alias("user_ids"), F.min("user_id").alias("first_id"), F.max("user_id").alias("last_id")
    )
    return per_key.where(F.col("user_ids") >= 2)


def feed_type_mismatches(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Per feed: rows whose own event type names the feed's stage, another stage, or none.

    The event type is taken from the row, not from the feed it arrived in, so these
    counts show how far the two disagree.
    """
    parts = []
    for feed, df in feeds.items():
        stage = feed.removesuffix("_events")
        kind = event_kind("event_type")
        parts.append(df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(kind == stage).alias("matching"),
            F.count_if(kind.isin(*EVENT_KINDS) & (kind != stage)).alias("other_stage"),
            F.count_if(kind.isNotNull() & ~kind.isin(*EVENT_KINDS)).alias("unknown_type"),
            F.count_if(kind.isNull()).alias("null_type"),
        ).select(F.lit(feed).alias("feed"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


USER_KEY_COLLISIONS_SQL = f"""WITH {q.CLEAN_USERS_CTE}
SELECT concat_ws('_', user_id, user_name) AS user_key, count(*) AS user_ids, min(user_id) AS first_id,
  max(user_id) AS last_id
FROM clean_users GROUP BY 1 HAVING count(*) >= 2"""

FEED_TYPE_MISMATCHES_SQL = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, count(*) AS row_count,
  count(*) FILTER (WHERE {q.kind_sql('event_type')} = '{feed.removesuffix('_events')}') AS matching,
  count(*) FILTER (WHERE {q.kind_sql('event_type')} IN ('sent', 'open', 'click', 'unsubscribe')
                   AND {q.kind_sql('event_type')} <> '{feed.removesuffix('_events')}') AS other_stage,
  count(*) FILTER (WHERE event_type IS NOT NULL
                   AND {q.kind_sql('event_type')} NOT IN ('sent', 'open', 'click', 'unsubscribe')) AS unknown_type,
  count(*) FILTER (WHERE event_type IS NULL) AS null_type
FROM {feed}""" for feed in FEEDS
)


# The dimension that each key column of the fact leads to.
KEYED_DIMENSIONS = {
    "campaign_key": "dim_campaign", "user_key": "dim_user", "marketing_key": "dim_marketing", "country_key": "dim_country", "device_key": "dim_device",
}


def key_check(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Fact rows whose keys lead to no row of their dimension, or to several; one row per key column.

    ``dimensions`` holds a dimension by key column.  Fact rows are counted by key before they meet the
    dimensions' counts, so no row is multiplied by a repeated key and a frequent key costs one row.
    """
    def listed(df: DataFrame, columns) -> DataFrame:
        return df.select(_by_key_column({c: F.col(c).cast("string") for c in columns})).groupBy("key_column", "key").agg(F.count(F.lit(1)).alias("n"))

    used = listed(fact, dimensions)
    known = reduce(DataFrame.unionByName, (listed(df, [c]) for c, df in dimensions.items())).select(
        F.col("key_column").alias("_column"), F.col("key").alias("_key"), F.col("n").alias("_times"))
    found = used.join(known, (F.col("key_column") == F.col("_column")) & (F.col("key") == F.col("_key")), "left")
    none = fact.sparkSession.range(1).select(_by_key_column({c: F.lit(None).cast("string") for c in dimensions})).select("key_column", F.lit(0).alias("n"), F.lit(1).alias("_times"))
    n = F.col("n")
    return found.select("key_column", "n", "_times").unionByName(none).groupBy("key_column").agg(
        F.sum("n").alias("fact_rows"), F.sum(F.when(F.col("_times").isNull(), n).otherwise(0)).alias("orphaned"),
        F.sum(F.when(F.col("_times") > 1, n).otherwise(0)).alias("ambiguous"))


def _by_key_column(keys):
    """One row for each (name, key)."""
    return F.inline(F.array(*[F.struct(F.lit(name).alias("key_column"), key.alias("key")) for name, key in keys.items()]))


# What typing made of the events of each product, for ``{events}`` bound to the clean events.
TYPING_BY_PRODUCT = """SELECT marketing_product, count(*) AS events,
  count(*) - count(user_id) AS without_user, count(*) - count(campaign_date) AS without_date,
  count(*) - count(event_status) AS without_status, count(*) - count(user_response_time) AS without_response_time
FROM {events} GROUP BY marketing_product"""

TYPING_BY_PRODUCT_SQL = f"WITH {q.CLEAN_EVENTS_CTE} " + TYPING_BY_PRODUCT.format(events="clean_events")
