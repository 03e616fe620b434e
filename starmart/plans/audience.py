"""Reports on audiences: who can be mailed, how often people were, and whom campaigns share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import int_text
from starmart.plans import duckdb_sql as q
from starmart.plans.fact import FACT_ROWS_CTE, dealt
from starmart.plans.identity import normalised_email
from starmart.plans.reports import with_kind
from starmart.sources.schemas import EVENT_KINDS

PRESSURE_DAYS = 30

# A cube over the fact: rows are first combined per user, and each user then counts once in each subtotal.  A user's rows are
# gathered before they are copied for the 16 subtotals, so the copies go straight into the sums: CUBE would shuffle
# all of them, with their users.
ENGAGEMENT_CUBE = """
WITH per_user AS (
  SELECT trunc(course_campaign_start_date, 'month') AS start_month, marketing_key, user_country, user_device_type, user_id,
    count(*) AS events,
    count_if(done AND kind = 'sent') AS sent, count_if(done AND kind = 'open') AS opens,
    count_if(done AND kind = 'click') AS clicks, count_if(done AND kind = 'unsubscribe') AS unsubscribes
  FROM (SELECT *, event_count <=> 1 AS done, lower(btrim(event_type, ' \\t\\n\\u000B\\f\\r')) AS kind FROM {fact})
  GROUP BY ALL),
by_user AS (
  SELECT user_id, collect_list(struct(start_month, marketing_team, user_country, user_device_type, events, sent, opens, clicks, unsubscribes)) AS parts
  FROM per_user JOIN {teams} USING (marketing_key)
  GROUP BY user_id),
subtotals AS (
  SELECT left_out, transform(parts, p -> struct(
      if(left_out & 8 = 0, p.start_month, NULL) AS start_month, if(left_out & 4 = 0, p.marketing_team, NULL) AS marketing_team,
      if(left_out & 2 = 0, p.user_country, NULL) AS user_country, if(left_out & 1 = 0, p.user_device_type, NULL) AS user_device_type)) AS places, parts
  FROM by_user LATERAL VIEW explode(sequence(0, 15)) AS left_out),
counted AS (
  SELECT left_out, place.*, part.events, part.sent, part.opens, part.clicks, part.unsubscribes, if(array_position(places, place) = i + 1, 1, 0) AS users
  FROM (SELECT left_out, places, i, places[i] AS place, part FROM subtotals LATERAL VIEW posexplode(parts) AS i, part))
SELECT
  concat_ws(',', if(left_out & 8 = 0, 'start_month', NULL), if(left_out & 4 = 0, 'marketing_team', NULL),
    if(left_out & 2 = 0, 'user_country', NULL), if(left_out & 1 = 0, 'user_device_type', NULL)) AS grouped_by,
  start_month, marketing_team, user_country, user_device_type,
  sum(events) AS events, sum(users) AS users, sum(sent) AS sent, sum(opens) AS opens, sum(clicks) AS clicks, sum(unsubscribes) AS unsubscribes
FROM counted
GROUP BY left_out, start_month, marketing_team, user_country, user_device_type
"""


def engagement_cube(fact: DataFrame, dim_marketing: DataFrame) -> DataFrame:
    """Engagement by every combination of campaign month, team, country and device, with all subtotals.

    ``grouped_by`` names the columns of a row's combination; the others are NULL.  A NULL in a named column is
    a value of its own.
    """
    return fact.sparkSession.sql(ENGAGEMENT_CUBE, fact=fact, teams=dim_marketing.select("marketing_key", "marketing_team"))


def mail_pressure_report(clean_events: DataFrame, days: int = PRESSURE_DAYS) -> DataFrame:
    """How people respond to a mailing by how many others they got in the ``days`` days before.

    A mailing is a user and a campaign with a dated done send; its day is the earliest.  A user has at most
    one mailing per campaign, so the window over days stays small however often feeds repeat their rows.
    """
    done = with_kind(clean_events).where((F.col("event_status") == 1) & F.col("user_id").isNotNull() & F.col("campaign_id").isNotNull())
    mailings = done.groupBy("user_id", "campaign_id").agg(
        F.min(F.when(F.col("kind") == "sent", F.unix_date("campaign_date"))).alias("day"),
        *[F.max((F.col("kind") == kind).cast("int")).alias(name) for kind, name in (("open", "opened"), ("click", "clicked"), ("unsubscribe", "unsubscribed"))],
    ).where(F.col("day").isNotNull())
    before = Window.partitionBy("user_id").orderBy("day").rangeBetween(-days, -1)
    pressed = mailings.withColumn("pressure", F.count(F.lit(1)).over(before).cast("int"))
    outcomes = ("opened", "clicked", "unsubscribed")
    report = pressed.groupBy("pressure").agg(F.count(F.lit(1)).alias("mailings"), *[F.sum(c).alias(c) for c in outcomes])
    rates = zip(outcomes, ("open_rate", "click_rate", "unsubscribe_rate"), strict=True)
    return report.select("*", *[(F.col(c) / F.col("mailings")).alias(rate) for c, rate in rates])


def mailing_audience(users: DataFrame, clean_users: DataFrame, clean_events: DataFrame) -> DataFrame:
    """One row per e-mail address that can be mailed.

    An address that any snapshot of an unsubscribed user carries is blocked, also if the user has another one by now.
    Several users of an address are one recipient, named after the smallest id.
    """
    left = with_kind(clean_events).where((F.col("event_status") == 1) & (F.col("kind") == "unsubscribe")).select("user_id").distinct()
    addresses = users.select(int_text("user_id").alias("user_id"), normalised_email().alias("email")).where("email is not null").distinct()
    blocked = addresses.join(left, "user_id", "left_semi").select("email").distinct()
    reachable = clean_users.select(normalised_email().alias("email"), "user_id", "user_name").where("email is not null").groupBy("email").agg(
        F.min("user_id").alias("first_id"), F.min_by("user_name", "user_id").alias("user_name"), F.count(F.lit(1)).alias("ids"))
    return reachable.join(blocked, "email", "left_anti").select("email", F.col("first_id").alias("user_id"), "user_name", "ids")


def campaign_overlap_with(fact: DataFrame, campaign_id: str) -> DataFrame:
    """How much of each other campaign's clicking audience clicked in ``campaign_id`` too.

    Every audience meets the given one only, so the work grows with the clicks and not with pairs of campaigns.
    """
    clicks = with_kind(fact).where((F.col("event_count") == 1) & (F.col("kind") == "click")).select("campaign_id", "user_id").distinct()
    given = clicks.where(F.col("campaign_id") == campaign_id).select(F.col("user_id").alias("_given"))
    size = given.select(F.count(F.lit(1))).scalar()
    others = clicks.where(F.col("campaign_id") != campaign_id).join(given, F.col("user_id") == F.col("_given"), "left")
    shared = F.col("shared_users")
    return others.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("users"), F.count("_given").alias("shared_users")).select(
        "campaign_id", "users", "shared_users", F.try_divide(shared, size).alias("share_of_given"), (shared / (F.col("users") + size - shared)).alias("jaccard"))


def journey_paths(clean_events: DataFrame) -> DataFrame:
    """How many recipients take each path through a campaign: its steps by first date, those of one day in funnel order."""
    done = with_kind(clean_events).where((F.col("event_status") == 1) & F.col("campaign_date").isNotNull() & F.col("campaign_id").isNotNull() & F.col("user_id").isNotNull())
    dates = dealt(done.select("campaign_id", "user_id", "kind", "campaign_date"), "campaign_id", "user_id").groupBy("campaign_id", "user_id").agg(*[F.min(F.when(F.col("kind") == kind, F.col("campaign_date"))).alias(kind) for kind in EVENT_KINDS])
    step = [F.when(F.col(kind).isNotNull(), F.struct(F.col(kind).alias("day"), F.lit(i).alias("place"), F.lit(kind).alias("kind"))) for i, kind in enumerate(EVENT_KINDS)]
    steps = dates.select("user_id", F.array_sort(F.array_compact(F.array(*step))).alias("steps"))
    paths = steps.select(
        "user_id", F.array_join("steps.kind", ">").alias("path"), F.datediff(F.element_at("steps", -1)["day"], F.element_at("steps", 1)["day"]).alias("days"))
    per_user = paths.groupBy("path", "user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("days").alias("days"))
    taken = per_user.groupBy("path").agg(F.sum("n").alias("journeys"), F.count(F.lit(1)).alias("users"), F.sum("days").alias("_days"))
    every = F.sum("journeys").over(Window.partitionBy())  # over one row a path, of which there are few
    return taken.select("path", "journeys", "users", (F.col("journeys") / every).alias("share"), (F.col("_days") / F.col("journeys")).alias("mean_days"))


def user_engagement_scores(clean_events: DataFrame) -> DataFrame:
    """Scores of 1 to 5 for how recently, how widely and how actively each responding user responds.

    A score depends on how many users have a lower value.  Users are counted per value, and only these counts, one for each day or
    number of campaigns, are put in order.
    """
    responses = with_kind(clean_events).where(
        (F.col("event_status") == 1) & F.col("kind").isin("open", "click") & F.col("campaign_id").isNotNull() & F.col("user_id").isNotNull())
    per_campaign = responses.groupBy("user_id", "campaign_id").agg(F.max("campaign_date").alias("last"), F.max((F.col("kind") == "click").cast("int")).alias("clicked"))
    scored = per_campaign.groupBy("user_id").agg(
        F.max("last").alias("last_response"), F.count(F.lit(1)).alias("campaigns"), F.sum("clicked").alias("clicked_campaigns"))
    for value, score in (("last_response", "recency_score"), ("campaigns", "frequency_score"), ("clicked_campaigns", "click_score")):
        lower = Window.orderBy(F.asc_nulls_first("_value")).rowsBetween(Window.unboundedPreceding, -1)
        counts = scored.groupBy(F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
        ranked = counts.select("_value", (F.lit(1) + F.floor(5 * F.coalesce(F.sum("_n").over(lower), F.lit(0)) / F.sum("_n").over(Window.partitionBy()))).cast("int").alias(score))
        scored = scored.join(ranked, F.col(value).eqNullSafe(F.col("_value"))).drop("_value")
    return scored


def anonymous_events(fact: DataFrame, secret: str, least_users: int = 10) -> DataFrame:
    """The fact for outside analysts: tokens instead of users, and places and devices only where enough users share them.

    A token is a digest keyed with ``secret``: the same user has the same token as long as the secret stays, and without it
    no user id can be tried out.
    """
    place = ["user_country", "user_state", "user_device_type"]
    shared = fact.select(*place, "user_id").distinct().groupBy(*place).agg(F.count("user_id").alias("_users")).where(F.col("_users") >= least_users)
    shared = shared.select(*[F.col(c).alias(f"_{c}") for c in place], F.lit(True).alias("_shown"))
    joined = fact.join(shared, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in place], "left")
    inner = F.sha2(F.concat(F.lit(f"{secret}:inner:"), F.col("user_id").cast("string")), 256)
    return joined.select(
        F.sha2(F.concat(F.lit(f"{secret}:outer:"), inner), 256).alias("user_token"), *[F.when(F.col("_shown"), F.col(c)).alias(c) for c in place],
        "campaign_id", "user_response_time_in_days", "event_type", "event_count")


_KIND = q.kind_sql("event_type")

ENGAGEMENT_CUBE_SQL = f"""WITH {FACT_ROWS_CTE},
k AS (SELECT f.*, CAST(date_trunc('month', course_campaign_start_date) AS DATE) AS start_month, marketing_team,
    CASE WHEN event_count = 1 THEN {_KIND} END AS kind
  FROM fact_rows f JOIN dim_marketing USING (marketing_key))
SELECT concat_ws(',', CASE WHEN grouping(start_month) = 0 THEN 'start_month' END, CASE WHEN grouping(marketing_team) = 0 THEN 'marketing_team' END,
    CASE WHEN grouping(user_country) = 0 THEN 'user_country' END, CASE WHEN grouping(user_device_type) = 0 THEN 'user_device_type' END) AS grouped_by,
  start_month, marketing_team, user_country, user_device_type, count(*) AS events, count(DISTINCT user_id) AS users,
  count(*) FILTER (WHERE kind = 'sent') AS sent, count(*) FILTER (WHERE kind = 'open') AS opens,
  count(*) FILTER (WHERE kind = 'click') AS clicks, count(*) FILTER (WHERE kind = 'unsubscribe') AS unsubscribes
FROM k GROUP BY CUBE (start_month, marketing_team, user_country, user_device_type) HAVING count(*) > 0"""

MAIL_PRESSURE_REPORT_SQL = f"""WITH {q.CLEAN_EVENTS_CTE},
done AS (SELECT *, {_KIND} AS kind FROM clean_events WHERE event_status = 1 AND user_id IS NOT NULL AND campaign_id IS NOT NULL),
mailings AS (SELECT user_id, campaign_id, min(campaign_date) AS day FROM done WHERE kind = 'sent' AND campaign_date IS NOT NULL GROUP BY ALL),
pressed AS (
  SELECT m.*, (SELECT count(*) FROM mailings o WHERE o.user_id = m.user_id AND m.day - o.day BETWEEN 1 AND {PRESSURE_DAYS}) AS pressure,
    {', '.join(f"EXISTS (SELECT 1 FROM done d WHERE d.user_id = m.user_id AND d.campaign_id = m.campaign_id AND d.kind = '{k}') AS {k}_" for k in ('open', 'click', 'unsubscribe'))}
  FROM mailings m)
SELECT CAST(pressure AS INTEGER) AS pressure, count(*) AS mailings, count(*) FILTER (WHERE open_) AS opened, count(*) FILTER (WHERE click_) AS clicked,
  count(*) FILTER (WHERE unsubscribe_) AS unsubscribed, opened / mailings AS open_rate, clicked / mailings AS click_rate, unsubscribed / mailings AS unsubscribe_rate
FROM pressed GROUP BY pressure"""

MAILING_AUDIENCE_SQL = f"""WITH {q.CLEAN_USERS_CTE},
{q.CLEAN_EVENTS_CTE},
gone AS (SELECT DISTINCT user_id FROM clean_events WHERE event_status = 1 AND {_KIND} = 'unsubscribe'),
blocked AS (SELECT {q.kind_sql('user_email')} AS email FROM users WHERE {q.int_sql('user_id')} IN (SELECT user_id FROM gone WHERE user_id IS NOT NULL))
SELECT {q.kind_sql('user_email')} AS email, min(user_id) AS user_id, first(user_name ORDER BY user_id) AS user_name, count(*) AS ids
FROM clean_users WHERE {q.kind_sql('user_email')} <> '' AND NOT EXISTS (SELECT 1 FROM blocked WHERE blocked.email = {q.kind_sql('user_email')})
GROUP BY 1"""


def overlap_sql(campaign_id: str) -> str:
    """DuckDB statement of :func:`campaign_overlap_with`."""
    return f"""WITH {FACT_ROWS_CTE},
clicks AS (SELECT DISTINCT campaign_id, user_id FROM fact_rows WHERE event_count = 1 AND {_KIND} = 'click'),
given AS (SELECT user_id FROM clicks WHERE campaign_id = '{campaign_id}')
SELECT campaign_id, count(*) AS users, count(*) FILTER (WHERE user_id IN (SELECT user_id FROM given)) AS shared_users,
  shared_users / nullif((SELECT count(*) FROM given), 0) AS share_of_given, shared_users / (users + (SELECT count(*) FROM given) - shared_users) AS jaccard
FROM clicks WHERE campaign_id <> '{campaign_id}' GROUP BY campaign_id"""


JOURNEY_PATHS_SQL = f"""WITH {q.CLEAN_EVENTS_CTE},
steps AS (SELECT campaign_id, user_id, {_KIND} AS kind, min(campaign_date) AS day FROM clean_events
  WHERE event_status = 1 AND campaign_id IS NOT NULL AND user_id IS NOT NULL AND campaign_date IS NOT NULL AND {_KIND} IN ('sent', 'open', 'click', 'unsubscribe')
  GROUP BY ALL),
journeys AS (SELECT user_id, string_agg(kind, '>' ORDER BY day, list_position(['sent', 'open', 'click', 'unsubscribe'], kind)) AS path, max(day) - min(day) AS days
  FROM steps GROUP BY campaign_id, user_id)
SELECT path, count(*) AS journeys, count(DISTINCT user_id) AS users, count(*) / (SELECT count(*) FROM journeys) AS share, avg(days) AS mean_days
FROM journeys GROUP BY path"""


def _scores_sql() -> str:
    def score(value: str, name: str) -> str:
        lower = f"o.{value} < u.{value} OR (o.{value} IS NULL AND u.{value} IS NOT NULL)"
        return f"CAST(1 + 5 * (SELECT count(*) FROM scored o WHERE {lower}) // (SELECT count(*) FROM scored) AS INTEGER) AS {name}"

    return f"""WITH {q.CLEAN_EVENTS_CTE},
scored AS (SELECT user_id, max(campaign_date) AS last_response, count(DISTINCT campaign_id) AS campaigns,
    count(DISTINCT campaign_id) FILTER (WHERE {_KIND} = 'click') AS clicked_campaigns
  FROM clean_events WHERE event_status = 1 AND user_id IS NOT NULL AND campaign_id IS NOT NULL AND {_KIND} IN ('open', 'click') GROUP BY user_id)
SELECT *, {score('last_response', 'recency_score')}, {score('campaigns', 'frequency_score')}, {score('clicked_campaigns', 'click_score')} FROM scored u"""


USER_ENGAGEMENT_SCORES_SQL = _scores_sql()
