"""Key lookups: every clean user and campaign resolved to its dimension keys.

The fact joins events to these two tables instead of to the five dimensions, so the
large event table is shuffled at most once per side.  Joins are plain equi-joins;
Spark's adaptive execution broadcasts a side only once its measured size is below the
broadcast threshold and otherwise keeps a sort-merge join, splitting skewed keys.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import concat_key, int_text, stable_key
from starmart.operators.dedup import keep_first
from starmart.plans import duckdb_sql as q
from starmart.plans.dimensions import DIM_MARKETING_CTE


def with_key(rows: DataFrame, dimension: DataFrame, key: str, on: Mapping[str, str]) -> DataFrame:
    """``rows`` with the ``key`` of every dimension row whose columns equal theirs, by ``on`` (row's: dimension's)."""
    known = dimension.select(key, *[F.col(theirs).alias(f"_{own}") for own, theirs in on.items()])
    return rows.join(known, [F.col(own) == F.col(f"_{own}") for own in on]).drop(*[f"_{own}" for own in on])


def user_lookup(clean_users: DataFrame, dim_user: DataFrame, dim_country: DataFrame,
                dim_device: DataFrame) -> DataFrame:
    """User, country and device keys of each clean user; a NULL country matches nothing.

    The country key comes from the distinct (key, country, state), so a state with two
    timezones does not duplicate the user.
    """
    places = dim_country.select("country_key", "user_country", "user_state").distinct()
    return with_user_keys(clean_users, dim_user, places, dim_device)


def with_user_keys(users: DataFrame, dim_user: DataFrame, dim_country: DataFrame, dim_device: DataFrame) -> DataFrame:
    """User rows with the keys of all dimension rows that match them, in the lookup's columns."""
    keyed = with_key(users, dim_user, "user_key", {"user_id": "user_id"})
    keyed = with_key(keyed, dim_country, "country_key", {"user_country": "user_country", "user_state": "user_state"})
    keyed = with_key(keyed, dim_device, "device_key", {"user_device_type": "device_type"})
    return keyed.select("user_key", "country_key", "device_key", "user_id", "user_name", "user_country", "user_state", "user_device_type")


def user_lookup_from_clean(clean_users: DataFrame) -> DataFrame:
    """The user lookup when the three dimensions are built from these same clean users.

    Each key is then a function of the clean row itself -- the dimension row matching
    the user is built from that row -- so no join is needed: ``user_key`` and
    ``country_key`` are the same text keys, ``device_key`` the same digest, and the
    country join matches exactly when the country is not NULL (the state never is).
    The result equals :func:`user_lookup` over freshly built dimensions, with one pass
    over clean users instead of four.
    """
    return clean_users.where(F.col("user_country").isNotNull()).select(
        concat_key("user_id", "user_name").alias("user_key"),
        concat_key("user_country", "user_state").alias("country_key"),
        stable_key("user_device_type").alias("device_key"),
        "user_id",
        "user_name",
        "user_country",
        "user_state",
        "user_device_type",
    )


def users_by_number(user_lookup: DataFrame) -> DataFrame:
    """The lookup keyed by the numeric user id the events carry.

    Ids that are not integer text match no event; when several texts give one number
    ('7', '007'), the smallest text wins.
    """
    numbered = user_lookup.withColumn("user_number", int_text("user_id")).where(
        F.col("user_number").isNotNull()
    )
    return keep_first(numbered, ["user_number"], [F.col("user_id").asc()], tie_break=False)


def _first_campaigns(clean_campaigns: DataFrame) -> DataFrame:
    """One clean row per campaign id: the earliest start, NULL last, then the smallest name, NULL last."""
    return keep_first(
        clean_campaigns,
        ["campaign_id"],
        [F.col("campaign_start_date").asc_nulls_last(), F.col("course_campaign_name").asc_nulls_last()],
    )


def _lookup_columns(campaigns: DataFrame) -> DataFrame:
    return campaigns.select(
        "campaign_key",
        "marketing_key",
        "campaign_id",
        "course_campaign_name",
        F.col("campaign_start_date").alias("course_campaign_start_date"),
        F.col("campaign_end_date").alias("course_campaign_end_date"),
        "digital_marketing_team",
    )


def campaign_lookup(clean_campaigns: DataFrame, dim_marketing: DataFrame) -> DataFrame:
    """One clean row per campaign id with its marketing key; a NULL team matches nothing.

    Teams match case-insensitively, through the upper-cased team of the dimension.
    """
    first = _first_campaigns(clean_campaigns)
    teams = dim_marketing.select("marketing_key", "marketing_team")
    return _lookup_columns(first.join(teams, F.upper(first["digital_marketing_team"]) == teams["marketing_team"]))


def campaign_lookup_without_key(clean_campaigns: DataFrame) -> DataFrame:
    """The campaign lookup with a NULL marketing key, for results that leave it out.

    Where the teams come from these same campaigns, each team that isn't NULL has its key.
    """
    first = _first_campaigns(clean_campaigns).where(F.col("digital_marketing_team").isNotNull())
    return _lookup_columns(first.withColumn("marketing_key", F.lit(None).cast("int")))


USER_LOOKUP_CTE = f"""{q.CLEAN_USERS_CTE},
user_lookup AS (
  SELECT concat_ws('_', u.user_id, u.user_name) AS user_key, c.country_key, md5(u.user_device_type) AS device_key,
    u.user_id, u.user_name, u.user_country, u.user_state, u.user_device_type
  FROM clean_users u
  JOIN (SELECT DISTINCT concat_ws('_', user_country, user_state) AS country_key, user_country, user_state
        FROM clean_users) c
    ON u.user_country = c.user_country AND u.user_state = c.user_state)"""

USER_LOOKUP_SQL = f"WITH {USER_LOOKUP_CTE} SELECT * FROM user_lookup"

CAMPAIGN_LOOKUP_CTE = f"""{DIM_MARKETING_CTE},
campaign_lookup AS (
  SELECT campaign_key, m.marketing_key, campaign_id, course_campaign_name,
    campaign_start_date AS course_campaign_start_date, campaign_end_date AS course_campaign_end_date,
    digital_marketing_team
  FROM (SELECT *, row_number() OVER (PARTITION BY campaign_id
          ORDER BY campaign_start_date ASC NULLS LAST, course_campaign_name ASC NULLS LAST) AS rn
        FROM clean_campaigns) f
  JOIN dim_marketing m ON upper(f.digital_marketing_team) = m.marketing_team
  WHERE rn = 1)"""

CAMPAIGN_LOOKUP_SQL = f"WITH {CAMPAIGN_LOOKUP_CTE} SELECT * FROM campaign_lookup"
