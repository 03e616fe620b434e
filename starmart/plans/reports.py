"""Reports over the event fact and the clean events.

Every report groups by its own key with built-in aggregates, so Spark combines rows on
the map side before the shuffle; a hot campaign or user costs one partial row per map
task.  Distinct user counts are done as a distinct over (key, user) followed by a
count, rather than several DISTINCT aggregates that would multiply the rows.
Event types are compared trimmed and lower-cased, and types outside the four funnel
stages are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import event_kind
from starmart.plans import duckdb_sql as q
from starmart.plans.fact import FACT_ROWS_CTE, RESOLVED_CTE
from starmart.sources.schemas import EVENT_KINDS


def with_kind(df: DataFrame, source: str = "event_type") -> DataFrame:
    """Rows whose type is a funnel stage, with the normalised type in ``kind``."""
    return df.withColumn("kind", event_kind(source)).where(F.col("kind").isin(*EVENT_KINDS))


def _done(status: str = "event_count") -> Column:
    return F.col(status) == 1


def _count_when(cond: Column) -> Column:
    return F.count_if(cond)


def _ratio(num: str, den: str) -> Column:
    return F.when(F.col(den) > 0, F.col(num) / F.col(den))


def campaign_funnel(fact: DataFrame) -> DataFrame:
    """Per campaign, distinct users with a done sent, open, click and unsubscribe, and rates."""
    reached = with_kind(fact).where(_done()).select("campaign_id", "kind", "user_id").distinct()
    per_campaign = reached.groupBy("campaign_id").agg(
        *[_count_when(F.col("kind") == k).alias(f"{name}_users")
          for k, name in (("sent", "sent"), ("open", "opened"), ("click", "clicked"),
                          ("unsubscribe", "unsubscribed"))]
    )
    return per_campaign.select(
        "campaign_id", "sent_users", "opened_users", "clicked_users", "unsubscribed_users",
        _ratio("opened_users", "sent_users").alias("open_rate"),
        _ratio("clicked_users", "sent_users").alias("click_rate"),
        _ratio("unsubscribed_users", "sent_users").alias("unsubscribe_rate"),
    )


def campaign_event_counts(fact: DataFrame) -> DataFrame:
    """Per campaign and type: fact rows, done rows and distinct users."""
    return with_kind(fact).groupBy("campaign_id", F.col("kind").alias("event_type")).agg(
        F.count(F.lit(1)).alias("events"),
        _count_when(_done()).alias("done_events"),
        F.count_distinct("user_id").alias("users"),
    )


def daily_event_counts(clean_events: DataFrame) -> DataFrame:
    """Per event date (NULL is one group) and type: rows, done rows, distinct users."""
    return with_kind(clean_events).groupBy(
        F.col("campaign_date").alias("event_date"), F.col("kind").alias("event_type")
    ).agg(
        F.count(F.lit(1)).alias("events"),
        _count_when(_done("event_status")).alias("done_events"),
        F.count_distinct("user_id").alias("users"),
    )


def _responded() -> Column:
    days = F.col("user_response_time_in_days")
    return days.isNotNull() & (days != -1)


def monthly_campaign_activity(fact: DataFrame) -> DataFrame:
    """Fact rows, campaigns, users and mean response days by campaign start month.

    Rows are first combined per (month, campaign, user), carrying counts and sums, so
    the two distinct counts expand that smaller table rather than every fact row.
    """
    days = F.col("user_response_time_in_days")
    keys = ["campaign_year", "campaign_month"]
    per_pair = fact.groupBy(*keys, "campaign_id", "user_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.when(_responded(), days)).alias("_days"),
        F.count_if(_responded()).alias("_responses"),
    )
    return per_pair.groupBy(*keys).agg(
        F.sum("_rows").cast("bigint").alias("events"),
        F.count_distinct("campaign_id").alias("campaigns"),
        F.count_distinct("user_id").alias("users"),
        F.try_divide(F.sum("_days"), F.sum("_responses")).alias("mean_response_days"),
    )


def team_performance(fact: DataFrame, dim_marketing: DataFrame) -> DataFrame:
    """Done events of each type and campaigns per marketing team and place."""
    per_key = with_kind(fact).groupBy("marketing_key").agg(
        F.count_distinct("campaign_id").alias("campaigns"),
        *[_count_when(_done() & (F.col("kind") == k)).alias(name)
          for k, name in (("sent", "sent"), ("open", "opens"), ("click", "clicks"),
                          ("unsubscribe", "unsubscribes"))],
    )
    teams = dim_marketing.select("marketing_key", "marketing_team", "marketing_place")
    return per_key.join(teams, "marketing_key").select(
        "marketing_team", "marketing_place", "campaigns", "sent", "opens", "clicks", "unsubscribes"
    )


def _engagement(fact: DataFrame, keys: list[str], kinds: tuple[tuple[str, str], ...]) -> DataFrame:
    out = with_kind(fact).groupBy(*keys).agg(
        F.count_distinct("user_id").alias("users"),
        *[_count_when(_done() & (F.col("kind") == k)).alias(name) for k, name in kinds],
    )
    return out.withColumn("click_through", _ratio("clicks", "opens"))


def country_engagement(fact: DataFrame) -> DataFrame:
    """Users reached, done opens and clicks and click-through per country and state."""
    return _engagement(fact, ["user_country", "user_state"], (("open", "opens"), ("click", "clicks")))


def device_engagement(fact: DataFrame) -> DataFrame:
    """Users reached, done opens, clicks, unsubscribes and click-through per device type."""
    out = _engagement(fact, ["user_device_type"],
                      (("open", "opens"), ("click", "clicks"), ("unsubscribe", "unsubscribes")))
    return out.select("user_device_type", "users", "opens", "clicks", "unsubscribes", "click_through")


def response_time_stats(fact: DataFrame) -> DataFrame:
    """Per type: responses, no-responses (-1), unknown (NULL) and min / max / mean days."""
    days = F.col("user_response_time_in_days")
    responded = F.when(_responded(), days)
    return with_kind(fact).groupBy(F.col("kind").alias("event_type")).agg(
        _count_when(_responded()).alias("responses"),
        _count_when(days == -1).alias("no_response"),
        _count_when(days.isNull()).alias("unknown"),
        F.min(responded).alias("min_days"),
        F.max(responded).alias("max_days"),
        F.avg(responded).alias("mean_days"),
    )


def _ranked(top: DataFrame, order: list[Column], cols: list[str]) -> DataFrame:
    """Number the (already limited) top rows 1..k; the window sees at most k rows."""
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *cols)


def _named(per_name: DataFrame, key: str, names: list[str]) -> DataFrame:
    """One row per ``key`` from sums per key and names: the smallest of each name, the total of all else.

    Summing per name first keeps the bulk of the rows in a hash aggregate, which a minimum of texts isn't.
    """
    sums = [c for c in per_name.columns if c not in (key, *names)]
    return per_name.groupBy(key).agg(*[F.min(c).alias(c) for c in names], *[F.sum(c).alias(c) for c in sums])


def top_campaigns_by_clicks(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` campaigns with the most distinct clicking users, ranked."""
    clicks = with_kind(fact).where(_done() & (F.col("kind") == "click"))
    per_campaign = clicks.select("campaign_id", "user_id", "course_campaign_name").distinct().groupBy("campaign_id").agg(
        F.count_distinct("user_id").alias("clicked_users"),
        F.min("course_campaign_name").alias("course_campaign_name"),
    )
    order = [F.col("clicked_users").desc(), F.col("campaign_id").asc()]
    top = per_campaign.orderBy(*order).limit(k)
    return _ranked(top, order, ["campaign_id", "course_campaign_name", "clicked_users"])


def top_users_by_engagement(fact: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` users with the most done opens and clicks, ranked."""
    engaged = with_kind(fact).where(_done() & F.col("kind").isin("open", "click"))
    names = ["user_key", "user_name"]
    per_user = _named(engaged.groupBy("user_id", *names).agg(F.count(F.lit(1)).alias("engagements")), "user_id", names)
    order = [F.col("engagements").desc(), F.col("user_id").asc()]
    top = per_user.orderBy(*order).limit(k)
    return _ranked(top, order, ["user_id", "user_key", "user_name", "engagements"])


def unsubscribed_users(fact: DataFrame) -> DataFrame:
    """Users with a done unsubscribe: their key, unsubscribe rows and campaigns left."""
    rows = with_kind(fact).where(_done() & (F.col("kind") == "unsubscribe"))
    per_campaign = rows.groupBy("user_id", "user_key", "campaign_id").agg(F.count(F.lit(1)).alias("_events"))
    return per_campaign.groupBy("user_id").agg(
        F.min("user_key").alias("user_key"),
        F.sum("_events").alias("unsubscribe_events"),
        F.count_distinct("campaign_id").alias("campaigns"),
    )


def never_engaged_users(fact: DataFrame) -> DataFrame:
    """Users with a done sent row and no done open or click anywhere."""
    done = with_kind(fact).where(_done())
    per_user = _named(done.groupBy("user_id", "user_key").agg(
        _count_when(F.col("kind") == "sent").alias("sent_events"),
        _count_when(F.col("kind").isin("open", "click")).alias("_engaged"),
    ), "user_id", ["user_key"])
    return per_user.where((F.col("sent_events") > 0) & (F.col("_engaged") == 0)).select(
        "user_id", "user_key", "sent_events"
    )


def campaign_target_vs_actual(campaign_lookup: DataFrame, dim_campaign: DataFrame, fact: DataFrame) -> DataFrame:
    """Planned counters of each looked-up campaign against its done fact rows."""
    kinds = (("sent", "sent"), ("open", "open"), ("click", "click"), ("unsubscribe", "unsubscribe"))
    actual = with_kind(fact).where(_done()).groupBy("campaign_id").agg(
        *[_count_when(F.col("kind") == k).alias(f"actual_{name}") for k, name in kinds]
    )
    planned = campaign_lookup.select("campaign_id", "campaign_key").join(
        dim_campaign.select("campaign_key", "campaign_id",
                            *[F.col(f"campaign_agenda_{n}").alias(f"planned_{n}") for _, n in kinds]),
        ["campaign_key", "campaign_id"], "left",
    )
    joined = planned.join(actual, "campaign_id", "left")
    cols = ["campaign_id"]
    for _, n in kinds:
        cols += [f"planned_{n}", F.coalesce(F.col(f"actual_{n}"), F.lit(0)).alias(f"actual_{n}")]
    return joined.select(*cols)


def campaign_daily_funnel(matched: DataFrame) -> DataFrame:
    """Distinct users per funnel stage, campaign and event day, and how many days after the campaign's start that was.

    ``matched`` are the events of the fact with their own date (:func:`starmart.plans.fact.match_events`).
    """
    done = with_kind(matched).where(_done("event_status"))
    reached = done.select("campaign_id", F.col("campaign_date").alias("event_date"), F.col("c_course_campaign_start_date").alias("_start"), "kind", "user_id").distinct()
    stages = (("sent", "sent"), ("open", "opened"), ("click", "clicked"), ("unsubscribe", "unsubscribed"))
    return reached.groupBy("campaign_id", "event_date", "_start").agg(*[_count_when(F.col("kind") == k).alias(f"{name}_users") for k, name in stages]).select(
        "campaign_id", "event_date", F.datediff("event_date", "_start").alias("days_since_start"), *[f"{name}_users" for _, name in stages])


def late_event_report(clean_events: DataFrame, campaign_lookup: DataFrame) -> DataFrame:
    """Per looked-up campaign: matched events, undated, early, late and worst lateness.

    Events are first counted per (campaign, date) -- a partial aggregate whose size is
    bounded by campaigns x days -- and only those counts meet the lookup.
    """
    per_day = clean_events.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id", "campaign_date").agg(
        F.count(F.lit(1)).alias("_n")
    )
    spans = campaign_lookup.select("campaign_id", F.col("course_campaign_start_date").alias("_start"),
                                   F.col("course_campaign_end_date").alias("_end"))
    j = per_day.join(spans, "campaign_id")
    date = F.col("campaign_date")
    late_days = F.datediff(date, F.col("_end"))
    return j.groupBy("campaign_id").agg(
        F.sum("_n").alias("events"),
        F.coalesce(F.sum(F.when(date.isNull(), F.col("_n"))), F.lit(0)).alias("undated"),
        F.coalesce(F.sum(F.when(date < F.col("_start"), F.col("_n"))), F.lit(0)).alias("early_events"),
        F.coalesce(F.sum(F.when(date > F.col("_end"), F.col("_n"))), F.lit(0)).alias("late_events"),
        F.max(F.when(date > F.col("_end"), late_days)).alias("max_days_late"),
    ).select("campaign_id", *[F.col(c).cast("bigint").alias(c) for c in
                              ("events", "undated", "early_events", "late_events")], "max_days_late")


def user_first_last_event(clean_events: DataFrame) -> DataFrame:
    """Per user number: first and last event date, events and campaigns touched."""
    return clean_events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min("campaign_date").alias("first_event_date"),
        F.max("campaign_date").alias("last_event_date"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("campaign_id").alias("campaigns"),
    )


def cohort_open_retention(clean_events: DataFrame) -> DataFrame:
    """Share of each first-send monthly cohort that opens mail in each later month."""
    done = with_kind(clean_events).where(
        F.col("user_id").isNotNull() & F.col("campaign_date").isNotNull() & (F.col("event_status") == 1)
    )
    cohorts = done.where(F.col("kind") == "sent").groupBy("user_id").agg(
        F.trunc(F.min("campaign_date"), "month").alias("cohort_month")
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    opens = done.where(F.col("kind") == "open").select(
        "user_id", F.trunc("campaign_date", "month").alias("_month")
    ).distinct()
    offsets = opens.join(cohorts, "user_id").select(
        "cohort_month", "user_id",
        F.months_between("_month", "cohort_month").cast("int").alias("month_offset"),
    ).where(F.col("month_offset") >= 0)
    active = offsets.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_users"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("share"),
    )


# What each report returns, stated in DuckDB SQL over the raw tables.
def _over_fact(body: str) -> str:
    return f"WITH {FACT_ROWS_CTE},\nk AS (SELECT *, {q.kind_sql('event_type')} AS kind FROM fact_rows " \
           f"WHERE {q.kind_sql('event_type')} IN ('sent', 'open', 'click', 'unsubscribe'))\n{body}"


def _over_events(body: str) -> str:
    return f"WITH {q.CLEAN_EVENTS_CTE},\nk AS (SELECT *, {q.kind_sql('event_type')} AS kind FROM clean_events " \
           f"WHERE {q.kind_sql('event_type')} IN ('sent', 'open', 'click', 'unsubscribe'))\n{body}"


CAMPAIGN_FUNNEL_SQL = _over_fact("""SELECT campaign_id,
  count(DISTINCT user_id) FILTER (WHERE kind = 'sent') AS sent_users,
  count(DISTINCT user_id) FILTER (WHERE kind = 'open') AS opened_users,
  count(DISTINCT user_id) FILTER (WHERE kind = 'click') AS clicked_users,
  count(DISTINCT user_id) FILTER (WHERE kind = 'unsubscribe') AS unsubscribed_users,
  CASE WHEN sent_users > 0 THEN opened_users / sent_users END AS open_rate,
  CASE WHEN sent_users > 0 THEN clicked_users / sent_users END AS click_rate,
  CASE WHEN sent_users > 0 THEN unsubscribed_users / sent_users END AS unsubscribe_rate
FROM k WHERE event_count = 1 GROUP BY campaign_id""")

CAMPAIGN_EVENT_COUNTS_SQL = _over_fact("""SELECT campaign_id, kind AS event_type, count(*) AS events,
  count(*) FILTER (WHERE event_count = 1) AS done_events, count(DISTINCT user_id) AS users
FROM k GROUP BY campaign_id, kind""")

DAILY_EVENT_COUNTS_SQL = _over_events("""SELECT campaign_date AS event_date, kind AS event_type, count(*) AS events,
  count(*) FILTER (WHERE event_status = 1) AS done_events, count(DISTINCT user_id) AS users
FROM k GROUP BY campaign_date, kind""")

MONTHLY_CAMPAIGN_ACTIVITY_SQL = _over_fact("""SELECT campaign_year, campaign_month, count(*) AS events,
  count(DISTINCT campaign_id) AS campaigns, count(DISTINCT user_id) AS users,
  avg(user_response_time_in_days) FILTER (WHERE user_response_time_in_days <> -1) AS mean_response_days
FROM fact_rows GROUP BY campaign_year, campaign_month""")


def _team_sql() -> str:
    return f"""WITH {FACT_ROWS_CTE},
k AS (SELECT *, {q.kind_sql('event_type')} AS kind FROM fact_rows
      WHERE {q.kind_sql('event_type')} IN ('sent', 'open', 'click', 'unsubscribe'))
SELECT m.marketing_team, m.marketing_place, count(DISTINCT k.campaign_id) AS campaigns,
  count(*) FILTER (WHERE event_count = 1 AND kind = 'sent') AS sent,
  count(*) FILTER (WHERE event_count = 1 AND kind = 'open') AS opens,
  count(*) FILTER (WHERE event_count = 1 AND kind = 'click') AS clicks,
  count(*) FILTER (WHERE event_count = 1 AND kind = 'unsubscribe') AS unsubscribes
FROM k JOIN dim_marketing m ON k.marketing_key = m.marketing_key
GROUP BY m.marketing_team, m.marketing_place"""


TEAM_PERFORMANCE_SQL = _team_sql()

COUNTRY_ENGAGEMENT_SQL = _over_fact("""SELECT user_country, user_state, count(DISTINCT user_id) AS users,
  count(*) FILTER (WHERE event_count = 1 AND kind = 'open') AS opens,
  count(*) FILTER (WHERE event_count = 1 AND kind = 'click') AS clicks,
  CASE WHEN opens > 0 THEN clicks / opens END AS click_through
FROM k GROUP BY user_country, user_state""")

DEVICE_ENGAGEMENT_SQL = _over_fact("""SELECT user_device_type, count(DISTINCT user_id) AS users,
  count(*) FILTER (WHERE event_count = 1 AND kind = 'open') AS opens,
  count(*) FILTER (WHERE event_count = 1 AND kind = 'click') AS clicks,
  count(*) FILTER (WHERE event_count = 1 AND kind = 'unsubscribe') AS unsubscribes,
  CASE WHEN opens > 0 THEN clicks / opens END AS click_through
FROM k GROUP BY user_device_type""")

RESPONSE_TIME_STATS_SQL = _over_fact("""SELECT kind AS event_type,
  count(*) FILTER (WHERE user_response_time_in_days <> -1) AS responses,
  count(*) FILTER (WHERE user_response_time_in_days = -1) AS no_response,
  count(*) FILTER (WHERE user_response_time_in_days IS NULL) AS unknown,
  min(user_response_time_in_days) FILTER (WHERE user_response_time_in_days <> -1) AS min_days,
  max(user_response_time_in_days) FILTER (WHERE user_response_time_in_days <> -1) AS max_days,
  avg(user_response_time_in_days) FILTER (WHERE user_response_time_in_days <> -1) AS mean_days
FROM k GROUP BY kind""")

TOP_CAMPAIGNS_BY_CLICKS_SQL = _over_fact("""SELECT CAST(row_number() OVER (ORDER BY clicked_users DESC, campaign_id) AS INTEGER) AS rank,
  campaign_id, course_campaign_name, clicked_users
FROM (SELECT campaign_id, min(course_campaign_name) AS course_campaign_name, count(DISTINCT user_id) AS clicked_users
      FROM k WHERE event_count = 1 AND kind = 'click' GROUP BY campaign_id)
ORDER BY clicked_users DESC, campaign_id LIMIT 10""")

TOP_USERS_BY_ENGAGEMENT_SQL = _over_fact("""SELECT CAST(row_number() OVER (ORDER BY engagements DESC, user_id) AS INTEGER) AS rank,
  user_id, user_key, user_name, engagements
FROM (SELECT user_id, min(user_key) AS user_key, min(user_name) AS user_name, count(*) AS engagements
      FROM k WHERE event_count = 1 AND kind IN ('open', 'click') GROUP BY user_id)
ORDER BY engagements DESC, user_id LIMIT 100""")

UNSUBSCRIBED_USERS_SQL = _over_fact("""SELECT user_id, min(user_key) AS user_key, count(*) AS unsubscribe_events,
  count(DISTINCT campaign_id) AS campaigns
FROM k WHERE event_count = 1 AND kind = 'unsubscribe' GROUP BY user_id""")

NEVER_ENGAGED_USERS_SQL = _over_fact("""SELECT user_id, min(user_key) AS user_key,
  count(*) FILTER (WHERE kind = 'sent') AS sent_events
FROM k WHERE event_count = 1 GROUP BY user_id
HAVING count(*) FILTER (WHERE kind = 'sent') > 0 AND count(*) FILTER (WHERE kind IN ('open', 'click')) = 0""")


def _target_sql() -> str:
    return f"""WITH {FACT_ROWS_CTE},
k AS (SELECT *, {q.kind_sql('event_type')} AS kind FROM fact_rows WHERE event_count = 1),
actual AS (SELECT campaign_id,
  count(*) FILTER (WHERE kind = 'sent') AS s, count(*) FILTER (WHERE kind = 'open') AS o,
  count(*) FILTER (WHERE kind = 'click') AS c, count(*) FILTER (WHERE kind = 'unsubscribe') AS u
  FROM k GROUP BY campaign_id)
SELECT l.campaign_id, d.campaign_agenda_sent AS planned_sent, coalesce(a.s, 0) AS actual_sent,
  d.campaign_agenda_open AS planned_open, coalesce(a.o, 0) AS actual_open,
  d.campaign_agenda_click AS planned_click, coalesce(a.c, 0) AS actual_click,
  d.campaign_agenda_unsubscribe AS planned_unsubscribe, coalesce(a.u, 0) AS actual_unsubscribe
FROM campaign_lookup l
LEFT JOIN clean_campaigns d ON l.campaign_key = d.campaign_key AND l.campaign_id = d.campaign_id
LEFT JOIN actual a ON l.campaign_id = a.campaign_id"""


CAMPAIGN_TARGET_VS_ACTUAL_SQL = _target_sql()


def _late_sql() -> str:
    return f"""WITH {RESOLVED_CTE}
SELECT e.campaign_id, count(*) AS events, count(*) FILTER (WHERE e.campaign_date IS NULL) AS undated,
  count(*) FILTER (WHERE e.campaign_date < c.course_campaign_start_date) AS early_events,
  count(*) FILTER (WHERE e.campaign_date > c.course_campaign_end_date) AS late_events,
  CAST(max(e.campaign_date - c.course_campaign_end_date) FILTER (WHERE e.campaign_date > c.course_campaign_end_date) AS INTEGER)
    AS max_days_late
FROM clean_events e JOIN campaign_lookup c ON e.campaign_id = c.campaign_id GROUP BY e.campaign_id"""


LATE_EVENT_REPORT_SQL = _late_sql()

USER_FIRST_LAST_EVENT_SQL = _over_events("""SELECT user_id, min(campaign_date) AS first_event_date,
  max(campaign_date) AS last_event_date, count(*) AS events, count(DISTINCT campaign_id) AS campaigns
FROM clean_events WHERE user_id IS NOT NULL GROUP BY user_id""")

COHORT_OPEN_RETENTION_SQL = _over_events("""SELECT cohort_month, month_offset, cohort_users, count(*) AS active_users,
  count(*) / cohort_users AS share
FROM (SELECT DISTINCT c.cohort_month, o.user_id,
        CAST(date_diff('month', c.cohort_month, date_trunc('month', o.campaign_date)) AS INTEGER) AS month_offset
      FROM k o
      JOIN (SELECT user_id, CAST(date_trunc('month', min(campaign_date)) AS DATE) AS cohort_month FROM k
            WHERE kind = 'sent' AND event_status = 1 AND user_id IS NOT NULL AND campaign_date IS NOT NULL
            GROUP BY user_id) c ON o.user_id = c.user_id
      WHERE o.kind = 'open' AND o.event_status = 1 AND o.campaign_date IS NOT NULL) x
JOIN (SELECT cohort_month AS cm, count(*) AS cohort_users FROM
        (SELECT user_id, CAST(date_trunc('month', min(campaign_date)) AS DATE) AS cohort_month FROM k
         WHERE kind = 'sent' AND event_status = 1 AND user_id IS NOT NULL AND campaign_date IS NOT NULL
         GROUP BY user_id) GROUP BY cohort_month) s ON s.cm = x.cohort_month
WHERE month_offset >= 0
GROUP BY cohort_month, month_offset, cohort_users""")

CAMPAIGN_DAILY_FUNNEL_SQL = f"""WITH {RESOLVED_CTE}
SELECT e.campaign_id, e.campaign_date AS event_date, CAST(e.campaign_date - any_value(c.course_campaign_start_date) AS INTEGER) AS days_since_start,
  count(DISTINCT e.user_id) FILTER (WHERE kind = 'sent') AS sent_users, count(DISTINCT e.user_id) FILTER (WHERE kind = 'open') AS opened_users,
  count(DISTINCT e.user_id) FILTER (WHERE kind = 'click') AS clicked_users, count(DISTINCT e.user_id) FILTER (WHERE kind = 'unsubscribe') AS unsubscribed_users
FROM (SELECT *, {q.kind_sql('event_type')} AS kind FROM clean_events WHERE event_status = 1) e
JOIN users_by_number u ON e.user_id = u.user_number JOIN campaign_lookup c ON e.campaign_id = c.campaign_id
WHERE kind IN ('sent', 'open', 'click', 'unsubscribe') GROUP BY e.campaign_id, e.campaign_date"""


def recipient_status(clean_events: DataFrame) -> DataFrame:
    """How far each recipient got with each campaign: the first date of each kind of event, and the furthest kind.

    Only done events that name both count.  A kind without any date has none, and still counts for ``status``.
    """
    done = with_kind(clean_events).where((F.col("event_status") == 1) & F.col("campaign_id").isNotNull() & F.col("user_id").isNotNull())
    return latest_status(done.select(
        "campaign_id", "user_id", *[F.when(F.col("kind") == k, F.col("campaign_date")).alias(f"{k}_date") for k in EVENT_KINDS], F.col("kind").alias("status")))


def latest_status(statuses: DataFrame) -> DataFrame:
    """One row per campaign and user out of several; their order and repeats don't matter."""
    stage = F.array_position(F.array(*[F.lit(k) for k in EVENT_KINDS]), F.col("status"))
    return statuses.groupBy("campaign_id", "user_id").agg(
        *[F.min(f"{k}_date").alias(f"{k}_date") for k in EVENT_KINDS], F.max_by("status", stage).alias("status"))


def _recipient_status_sql() -> str:
    kind = q.kind_sql("event_type")
    dates = ", ".join(f"min(campaign_date) FILTER (WHERE kind = '{k}') AS {k}_date" for k in EVENT_KINDS)
    furthest = " ".join(f"WHEN bool_or(kind = '{k}') THEN '{k}'" for k in reversed(EVENT_KINDS))
    return f"""WITH {q.CLEAN_EVENTS_CTE}
SELECT campaign_id, user_id, {dates}, CASE {furthest} END AS status
FROM (SELECT *, {kind} AS kind FROM clean_events)
WHERE event_status = 1 AND campaign_id IS NOT NULL AND user_id IS NOT NULL AND kind IN {EVENT_KINDS}
GROUP BY 1, 2"""


RECIPIENT_STATUS_SQL = _recipient_status_sql()
