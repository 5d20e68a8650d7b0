"""Strict parsing of raw text into typed values.

Spark's casts are lenient ('2024' casts to a timestamp, 'yes' to true, '1d' to
1.0), so every cast here sits behind a shape check and bad input becomes NULL.
All expressions are built-in and independent of the session time zone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, optionally T or a space and HH:mm:ss with an optional fraction,
# then optionally Z or a +HH:MM / -HH:MM offset.
TIMESTAMP_TEXT = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(Z|[+-]\d{2}:\d{2})?)?\z"
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}\z"
# Decimal or exponent notation, nothing else (no 'n/a', no empty text, no NaN).
NUMBER_TEXT = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"
BOOLEAN_TEXT = r"^(?i)(true|false)\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(text) -> Column:
    """Timestamp text to an instant; UTC when no zone is given; else NULL.

    Impossible dates and times (2025-02-30, 25:00:00) are NULL too.
    """
    t = _col(text)
    date = F.regexp_extract(t, TIMESTAMP_TEXT, 1)
    clock = F.regexp_extract(t, TIMESTAMP_TEXT, 2)
    zone = F.regexp_extract(t, TIMESTAMP_TEXT, 3)
    iso = F.concat(
        date, F.lit("T"),
        F.when(clock == "", F.lit("00:00:00")).otherwise(clock),
        F.when(zone == "", F.lit("Z")).otherwise(zone),
    )
    return F.when(t.rlike(TIMESTAMP_TEXT), iso.try_cast("timestamp"))


def parse_date(text) -> Column:
    """yyyy-MM-dd text to a date, else NULL (impossible dates included)."""
    t = _col(text)
    return F.when(t.rlike(DATE_TEXT), t.try_cast("date"))


def date_start_utc(text) -> Column:
    """A yyyy-MM-dd date as the instant of its midnight in UTC, else NULL."""
    t = _col(text)
    return F.when(parse_date(t).isNotNull(), F.concat(t, F.lit("T00:00:00Z")).try_cast("timestamp"))


def parse_double(text) -> Column:
    """Decimal or exponent text to a double, else NULL."""
    t = _col(text)
    return F.when(t.rlike(NUMBER_TEXT), t.try_cast("double"))


def parse_boolean(text) -> Column:
    """'true' or 'false' in any case to a boolean, else NULL."""
    t = _col(text)
    return F.when(t.rlike(BOOLEAN_TEXT), F.lower(t) == "true")


def new_marker() -> str:
    """A random end marker for strict JSON checks, fresh per run."""
    return "end-" + uuid.uuid4().hex


def _first_char(text: Column) -> Column:
    """The first character after JSON white space (space, tab, line feed, return)."""
    # Anchored at the start, so the match stops at the first other character.
    return F.regexp_extract(text, r"(?s)^[ \t\n\r]*(.)", 1)


def _wrapped(text: Column, marker: str) -> Column:
    # try_parse_json tolerates trailing text after one complete value; wrapping the
    # text as the first item of a two-item array with a random end marker makes
    # any trailing or extra text visible as a wrong item count or marker.
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{marker}"]')))


def _single_value(wrapped: Column, marker: str) -> Column:
    # The text was one value exactly when the marker is the second item and
    # there is no third item (a JSON null third item is a variant, not NULL).
    return (
        wrapped.isNotNull()
        & (F.variant_get(wrapped, "$[1]", "string") == marker)
        & F.variant_get(wrapped, "$[2]", "variant").isNull()
    )


def is_json_text(text, marker: str | None = None) -> Column:
    """True when the text is exactly one complete JSON text (RFC 8259).

    Surrounding white space is allowed, trailing text is not: '41.5' and '"x"'
    are JSON, '1989 Tour' is not. NULL text gives NULL.
    """
    t = _col(text)
    marker = marker or new_marker()
    w = _wrapped(t, marker)
    # A JSON text starts with one of these characters (after white space); the
    # cheap check spares parsing ordinary prose.
    may_be_json = _first_char(t).rlike(r'[\[{"\-0-9tfn]')
    return F.when(t.isNotNull(), F.coalesce(may_be_json & _single_value(w, marker), F.lit(False)))


def is_json_object_text(text, marker: str | None = None) -> Column:
    """True when the text is exactly one JSON object, else false (NULL text too)."""
    t = _col(text)
    marker = marker or new_marker()
    w = _wrapped(t, marker)
    # One complete value that starts with '{' is an object.
    starts_object = _first_char(t) == "{"
    return F.coalesce(starts_object & _single_value(w, marker), F.lit(False))


JSON_START = r'[\[{"\-0-9tfn]'


def json_candidate(text, marker: str, first_chars: str = JSON_START) -> Column:
    """The strict-check parse of a text (see ``single_json_value``), attempted only
    when its first character can start the wanted JSON; NULL otherwise."""
    t = _col(text)
    return F.when(t.isNotNull() & _first_char(t).rlike(first_chars), _wrapped(t, marker))


def single_json_value(parsed, marker: str) -> Column:
    """Whether a ``json_candidate`` parse shows exactly one complete JSON value."""
    return F.coalesce(_single_value(_col(parsed), marker), F.lit(False))


def hold(df, expr: Column, name: str):
    """Adds ``expr`` as column ``name``, evaluated once per row.

    The value comes out of a one-item generator, so the optimizer cannot copy
    the expression into later filters or projections that use it several
    times (which it would do for an ordinary projected column).
    """
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))


_PARSERS = {"timestamp": parse_timestamp, "date": parse_date, "double": parse_double, "boolean": parse_boolean}


def safe_cast_columns(df, types: dict[str, str]):
    """Cast text columns to timestamp, date, double or boolean by the strict rules;
    bad input becomes NULL."""
    return df.select(*[
        _PARSERS[types[c]](F.col(f"`{c}`")).alias(c) if c in types else F.col(f"`{c}`") for c in df.columns
    ])
