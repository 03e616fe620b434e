"""Fixed input schemas of the raw exports.

Every field is nullable and, except the user activity stamp, text exactly as exported.
Columns bind by position, so the order below is part of the contract.
"""

from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


USERS_SCHEMA = StructType(
    _text("user_id", "user_name", "user_email", "user_country", "user_state", "user_timezone")
    + [StructField("user_last_activity", IntegerType(), True)]
    + _text("user_device_type")
)

CAMPAIGNS_SCHEMA = StructType(
    _text(
        "campaign_id",
        "course_campaign_name",
        "campaign_agenda",
        "campaign_category",
        "campaign_agenda_sent",
        "campaign_agenda_open",
        "campaign_agenda_click",
        "campaign_agenda_unsubscribe",
        "digital_marketing_team",
        "course_campaign_start_date",
        "course_campaign_end_date",
        "marketing_product",
    )
)

EVENTS_SCHEMA = StructType(
    _text(
        "campaign_id",
        "course_campaign_name",
        "user_id",
        "user_name",
        "campaign_date",
        "digital_marketing_team",
        "event_status",
        "event_type",
        "marketing_product",
        "user_response_time",
    )
)

# The four event feeds, in the order their relative volume suggests (sent is the largest).
FEEDS = ("sent_events", "open_events", "click_events", "unsubscribe_events")

# The six raw tables of one export and their schemas.
RAW_TABLES = {
    "users": USERS_SCHEMA,
    "campaigns": CAMPAIGNS_SCHEMA,
    **{feed: EVENTS_SCHEMA for feed in FEEDS},
}

# The funnel stages an event type can name once trimmed and lower-cased.
EVENT_KINDS = ("sent", "open", "click", "unsubscribe")


_TYPES = {"string": StringType(), "int": IntegerType(), "bigint": LongType(), "double": DoubleType(), "date": DateType()}


def _typed(columns: str) -> StructType:
    """A schema from ``name type, name type, ...``."""
    return StructType([StructField(name, _TYPES[type_], True) for name, type_ in (c.split() for c in columns.split(","))])


CLEAN_EVENTS = """campaign_id string, course_campaign_name string, user_id bigint, user_name string, campaign_date date,
    digital_marketing_team string, event_status int, event_type string, marketing_product string,
    user_response_time bigint, user_response_time_in_days double"""

# The tables of a stored warehouse.
WAREHOUSE_TABLES = {
    "dim_user": _typed("user_key string, user_id string, user_name string, user_email string"),
    "dim_country": _typed("country_key string, user_country string, user_state string, user_timezone string"),
    "dim_device": _typed("device_key string, device_type string"),
    "dim_campaign": _typed("""campaign_key string, campaign_id string, course_campaign_name string, campaign_start_date date,
        campaign_end_date date, campaign_agenda string, campaign_category string, campaign_agenda_sent int,
        campaign_agenda_open int, campaign_agenda_click int, campaign_agenda_unsubscribe int"""),
    "dim_marketing": _typed("marketing_key int, marketing_team string, marketing_place string"),
    "fact_events": _typed("""fact_key bigint, campaign_key string, user_key string, marketing_key int, country_key string,
        device_key string, user_id bigint, user_name string, user_country string, user_state string, user_device_type string,
        campaign_id string, course_campaign_name string, course_campaign_start_date date, course_campaign_end_date date,
        digital_marketing_team string, user_response_time_in_days double, event_type string, event_count int,
        campaign_year int, campaign_month int, campaign_date int"""),
    "rejected_events": _typed(CLEAN_EVENTS + ", reject_reason string"),
}
