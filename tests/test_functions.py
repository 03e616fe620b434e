"""Parsing rules of the raw text, including random checks against exact arithmetic."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.functions import event_kind, int_text, mdy_date, response_days, second_token, stable_key


def _one(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_int_text(spark):
    values = ["12", " 1", "12.0", "+7", "-3", "007", "1,234", "n/a", "", "NaN", "1e3", "12.", ".5", "12\n",
              "2147483648", None]
    assert _one(spark, values, lambda c: int_text(c, "int")) == [
        12, 1, 12, 7, -3, 7, None, None, None, None, None, None, None, None, None, None]
    assert _one(spark, ["2147483648", "9223372036854775808"], int_text) == [2147483648, None]


def test_mdy_date(spark):
    values = ["01/15/2024", "02/29/2024", "02/30/2024", "4/2/2024", "2024-04-02", "tbd", "00/00/0000",
              "13/45/2024", " 01/15/2024", None]
    got = [str(d) if d else None for d in _one(spark, values, mdy_date)]
    assert got == ["2024-01-15", "2024-02-29", None, None, None, None, None, None, None, None]


def test_response_days_examples(spark):
    values = [-1, 12528000, 2592000000, 129600000, 0, 431999, 432000, -432000, None]
    assert _one(spark, values, response_days, "bigint") == [-1.0, 0.15, 30.0, 1.5, 0.0, 0.0, 0.01, -0.01, None]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(min_value=-(2**62), max_value=2**62), min_size=1, max_size=50))
def test_response_days_rounds_halves_away_from_zero(spark, values):
    def exact(ms):
        if ms == -1:
            return -1.0
        return float((Decimal(ms) / Decimal(86_400_000)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
    assert _one(spark, values, response_days, "bigint") == [exact(v) for v in values]


def test_tokens_keys_and_kinds(spark):
    assert _one(spark, ["TEAM_EAST", "CENTRAL", "TEAM_", "A__B", None], second_token) == ["EAST", None, "", "", None]
    assert _one(spark, ["mobile"], stable_key) == ["532c28d5412dd75bf975fb951c740a30"]
    assert _one(spark, [" open", "OPEN", "click ", "\topen\r\n", None], event_kind) == ["open", "open", "click", "open", None]
