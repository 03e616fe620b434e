"""Typed views of exported text, safe under ANSI mode.

Each helper returns a Column made of built-in expressions, so it stays inside
whole-stage code generation.  Bad input never raises: a text that does not follow
the rule becomes NULL, whatever ``spark.sql.ansi.enabled`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional sign and digits, optionally '.' and digits (the fraction is
# dropped).  The match is anchored at the absolute end so a trailing newline fails.
INT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Dates are exported as zero-padded month/day/year.
DATE_FORMAT = "MM/dd/yyyy"
DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
# Response times are milliseconds; -1 means the user did not respond.
NO_RESPONSE = -1
MILLIS_PER_DAY = 86_400_000
WHITE_SPACE = " \t\n\v\f\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_text(c: Column | str, type_: str = "bigint") -> Column:
    """Integer value of a text after trimming spaces; NULL if malformed or out of range.

    '12.0' gives 12, ' 1' gives 1, '1,234', 'n/a', '1e3', 'NaN' and '' give NULL.
    """
    t = F.trim(_col(c))
    whole = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    return F.when(t.rlike(INT_PATTERN), whole.try_cast(type_))


def mdy_date(c: Column | str, fmt: str = DATE_FORMAT, pattern: str = DATE_PATTERN) -> Column:
    """Date of a zero-padded ``MM/dd/yyyy`` text that names a real calendar day, else NULL.

    'tbd', ISO '2024-04-02', unpadded '4/2/2024' and '02/30/2024' all give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(pattern), F.try_to_date(c, fmt))


def response_days(ms: Column | str) -> Column:
    """Milliseconds as days rounded to two places, halves away from zero; -1 stays -1.0.

    The rounding is done on integers, so 12,528,000 ms (0.145 days) gives 0.15 exactly
    rather than whatever the nearest double of 0.145 would round to.
    """
    ms = _col(ms)
    exact = F.abs(ms.cast("decimal(20,0)"))
    hundredths = F.floor((exact + MILLIS_PER_DAY // 200) / (MILLIS_PER_DAY // 100))
    rounded = (F.signum(ms) * hundredths.cast("double")) / 100.0
    return F.when(ms == NO_RESPONSE, F.lit(-1.0)).when(ms.isNotNull(), rounded)


def concat_key(*cols: Column | str) -> Column:
    """Text key joining the parts with '_' and skipping NULL parts ('' if all are NULL)."""
    return F.concat_ws("_", *[_col(c) for c in cols])


def second_token(c: Column | str, sep: str = "_") -> Column:
    """Second ``sep``-separated token of a text; NULL if there is none, '' if it is empty."""
    return F.get(F.split(_col(c), sep), 1)


def stable_key(c: Column | str) -> Column:
    """Opaque key that is the same on every run: lower-case hex MD5 of the UTF-8 text."""
    return F.md5(_col(c).cast("binary"))


def event_kind(c: Column | str) -> Column:
    """Event type as a funnel stage: trimmed of white space and lower-cased ('OPEN', ' open\\n')."""
    return F.lower(F.btrim(_col(c), F.lit(WHITE_SPACE)))
