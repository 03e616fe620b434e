"""Column expressions shared by the plans; all are built-in Spark SQL functions."""

from starmart.functions.parsing import (
    concat_key,
    event_kind,
    int_text,
    mdy_date,
    response_days,
    second_token,
    stable_key,
)

__all__ = [
    "concat_key",
    "event_kind",
    "int_text",
    "mdy_date",
    "response_days",
    "second_token",
    "stable_key",
]
