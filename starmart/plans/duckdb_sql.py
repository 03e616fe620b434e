"""The parsing rules spelled in DuckDB SQL, to state independently what a plan returns.

Each plan module keeps, next to its Spark code, a DuckDB statement of its result over
the raw tables registered as views under their own names.  The tests run both and
compare.  The helpers below return SQL text fragments.
"""

from __future__ import annotations

FEED_UNION = (
    "(SELECT * FROM sent_events UNION ALL SELECT * FROM open_events "
    "UNION ALL SELECT * FROM click_events UNION ALL SELECT * FROM unsubscribe_events)"
)


def int_sql(col: str, type_: str = "BIGINT") -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({col}), '[+-]?[0-9]+(\\.[0-9]+)?') "
        f"THEN TRY_CAST(regexp_extract(trim({col}), '^[+-]?[0-9]+') AS {type_}) END"
    )


def date_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        f"THEN CAST(TRY_STRPTIME({col}, '%m/%d/%Y') AS DATE) END"
    )


def days_sql(ms: str) -> str:
    return (
        f"CASE WHEN {ms} = -1 THEN -1.0 WHEN {ms} IS NOT NULL THEN "
        f"CAST(sign({ms}) * ((abs(CAST({ms} AS HUGEINT)) + 432000) // 864000) AS DOUBLE) / 100.0 END"
    )


def kind_sql(col: str) -> str:
    return f"lower(trim({col}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))"


USERS_COLS = (
    "user_id", "user_name", "user_email", "user_country", "user_state",
    "user_timezone", "user_last_activity", "user_device_type",
)


def ties(cols, skip=()) -> str:
    return ", ".join(f"{c} ASC NULLS LAST" for c in cols if c not in skip)


CLEAN_USERS_CTE = f"""clean_users AS (
  SELECT user_id, user_name, user_email, user_country, user_state, user_timezone, user_device_type
  FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY user_last_activity DESC NULLS LAST,
      {ties(USERS_COLS, ('user_id',))}) AS rn
    FROM users)
  WHERE rn = 1 AND user_id IS NOT NULL AND user_device_type IS NOT NULL AND user_state IS NOT NULL)"""

CAMPAIGN_COLS = (
    "campaign_key", "campaign_id", "course_campaign_name", "campaign_agenda", "campaign_category",
    "campaign_agenda_sent", "campaign_agenda_open", "campaign_agenda_click",
    "campaign_agenda_unsubscribe", "digital_marketing_team", "campaign_start_date",
    "campaign_end_date", "marketing_product",
)

CLEAN_CAMPAIGNS_CTE = f"""typed_campaigns AS (
  SELECT concat_ws('_', campaign_id, course_campaign_name) AS campaign_key,
    campaign_id, course_campaign_name, campaign_agenda, campaign_category,
    {int_sql('campaign_agenda_sent', 'INTEGER')} AS campaign_agenda_sent,
    {int_sql('campaign_agenda_open', 'INTEGER')} AS campaign_agenda_open,
    {int_sql('campaign_agenda_click', 'INTEGER')} AS campaign_agenda_click,
    {int_sql('campaign_agenda_unsubscribe', 'INTEGER')} AS campaign_agenda_unsubscribe,
    digital_marketing_team,
    {date_sql('course_campaign_start_date')} AS campaign_start_date,
    {date_sql('course_campaign_end_date')} AS campaign_end_date,
    marketing_product
  FROM campaigns),
clean_campaigns AS (
  SELECT {', '.join(CAMPAIGN_COLS)}
  FROM (
    SELECT *, row_number() OVER (PARTITION BY campaign_id, course_campaign_name
      ORDER BY campaign_start_date ASC NULLS FIRST, {ties(CAMPAIGN_COLS, ('campaign_id', 'course_campaign_name'))}) AS rn
    FROM typed_campaigns)
  WHERE rn = 1 AND campaign_id IS NOT NULL)"""

CLEAN_EVENTS_CTE = f"""clean_events AS (
  SELECT campaign_id, course_campaign_name, user_id, user_name, campaign_date, digital_marketing_team,
    event_status, event_type, marketing_product, user_response_time,
    {days_sql('user_response_time')} AS user_response_time_in_days
  FROM (
    SELECT campaign_id, course_campaign_name, {int_sql('user_id')} AS user_id, user_name,
      {date_sql('campaign_date')} AS campaign_date, digital_marketing_team,
      {int_sql('event_status', 'INTEGER')} AS event_status, event_type, marketing_product,
      {int_sql('user_response_time')} AS user_response_time
    FROM {FEED_UNION}))"""
