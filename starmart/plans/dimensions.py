"""The five dimensions of the warehouse, built from clean users and clean campaigns.

Keys are text built from natural columns (user, country, campaign), a stable digest
(device) or a gap-free sequence (marketing team), so a rebuild over the same input
gives the same keys without coordination.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import concat_key, second_token, stable_key
from starmart.operators.numbering import number_rows
from starmart.plans import duckdb_sql as q


def dim_user(clean_users: DataFrame) -> DataFrame:
    """One row per clean user; ``user_key`` is '<id>_<name>' (a NULL name is skipped)."""
    return clean_users.select(
        concat_key("user_id", "user_name").alias("user_key"), "user_id", "user_name", "user_email"
    )


def dim_country(clean_users: DataFrame) -> DataFrame:
    """Distinct (country, state, timezone); ``country_key`` is '<country>_<state>'.

    The timezone is part of the grain but not of the key, so a state with two zones has
    two rows sharing one key; lookups use the distinct (key, country, state) instead.
    """
    grain = clean_users.select("user_country", "user_state", "user_timezone").distinct()
    return grain.select(
        concat_key("user_country", "user_state").alias("country_key"),
        "user_country",
        "user_state",
        "user_timezone",
    )


def dim_device(clean_users: DataFrame) -> DataFrame:
    """Distinct device types (case- and space-sensitive) with an MD5 key."""
    types = clean_users.select(F.col("user_device_type").alias("device_type")).distinct()
    return types.select(stable_key("device_type").alias("device_key"), "device_type")


def dim_campaign(clean_campaigns: DataFrame) -> DataFrame:
    """Clean campaigns without team and product."""
    return clean_campaigns.select(
        "campaign_key",
        "campaign_id",
        "course_campaign_name",
        "campaign_start_date",
        "campaign_end_date",
        "campaign_agenda",
        "campaign_category",
        "campaign_agenda_sent",
        "campaign_agenda_open",
        "campaign_agenda_click",
        "campaign_agenda_unsubscribe",
    )


def marketing_teams(teams: DataFrame, column: str = "digital_marketing_team") -> DataFrame:
    """Distinct upper-cased team texts (NULL is one row) with their place token."""
    upper = teams.select(F.upper(column).alias("marketing_team")).distinct()
    return upper.withColumn("marketing_place", second_token("marketing_team"))


def dim_marketing(clean_campaigns: DataFrame) -> DataFrame:
    """Distinct upper-cased teams numbered 1..n by team text, NULL first."""
    teams = marketing_teams(clean_campaigns)
    numbered = number_rows(teams, [F.col("marketing_team").asc_nulls_first()], "marketing_key", distinct=True)
    return numbered.select(
        F.col("marketing_key").cast("int").alias("marketing_key"), "marketing_team", "marketing_place"
    )


DIM_USER_SQL = f"""WITH {q.CLEAN_USERS_CTE}
SELECT concat_ws('_', user_id, user_name) AS user_key, user_id, user_name, user_email FROM clean_users"""

DIM_COUNTRY_SQL = f"""WITH {q.CLEAN_USERS_CTE}
SELECT concat_ws('_', user_country, user_state) AS country_key, user_country, user_state, user_timezone
FROM (SELECT DISTINCT user_country, user_state, user_timezone FROM clean_users)"""

DIM_DEVICE_SQL = f"""WITH {q.CLEAN_USERS_CTE}
SELECT md5(device_type) AS device_key, device_type
FROM (SELECT DISTINCT user_device_type AS device_type FROM clean_users)"""

DIM_CAMPAIGN_SQL = f"""WITH {q.CLEAN_CAMPAIGNS_CTE}
SELECT campaign_key, campaign_id, course_campaign_name, campaign_start_date, campaign_end_date,
  campaign_agenda, campaign_category, campaign_agenda_sent, campaign_agenda_open,
  campaign_agenda_click, campaign_agenda_unsubscribe
FROM clean_campaigns"""

DIM_MARKETING_CTE = f"""{q.CLEAN_CAMPAIGNS_CTE},
dim_marketing AS (
  SELECT CAST(row_number() OVER (ORDER BY marketing_team ASC NULLS FIRST) AS INTEGER) AS marketing_key,
    marketing_team, string_split(marketing_team, '_')[2] AS marketing_place
  FROM (SELECT DISTINCT upper(digital_marketing_team) AS marketing_team FROM clean_campaigns))"""

DIM_MARKETING_SQL = f"WITH {DIM_MARKETING_CTE} SELECT * FROM dim_marketing"
