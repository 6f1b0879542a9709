"""Scalar column helpers: cleaning, unit scaling, prefix removal, time."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

LAMPORTS_PER_SOL = 1e9
SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = 86_400_000_000

# Discord invite URL prefixes the collector strips, in the order it strips them.
DISCORD_INVITE_PREFIXES = (
    "https://discord.gg/invite/",
    "https://www.discord.gg/invite/",
    "https://www.discord.com/invite/",
    "https://discord.com/invite/",
    "https://www.discord.gg/",
    "https://www.discord.com/",
    "https://discord.com/",
    "https://discord.gg/",
)

# Twitter profile URL prefixes the collector strips, in order.
TWITTER_PREFIXES = (
    "https://www.twitter.com/",
    "https://twitter.com/",
)


def empty_to_null(c: Column) -> Column:
    """Empty text becomes NULL; everything else, blanks included, stays."""
    return F.when(c == F.lit(""), F.lit(None)).otherwise(c)


def zero_to_null(c: Column) -> Column:
    """A zero number becomes NULL, as the market collector stores it."""
    return F.nullif(c, F.lit(0))


def non_empty(c: Column) -> Column:
    """True when the text is neither NULL nor empty."""
    return c.isNotNull() & (c != F.lit(""))


def remove_first(c: Column, literal: str) -> Column:
    """Remove the first occurrence of a literal, anywhere in the text.

    `replace` would remove every occurrence; a lazy regex anchored at the
    start keeps everything before the first match and drops only that match.
    """
    pattern = "(?s)^(.*?)" + "\\Q" + literal + "\\E"
    return F.regexp_replace(c, pattern, "$1")


def strip_prefixes(c: Column, prefixes: tuple[str, ...]) -> Column:
    """Apply `remove_first` for each prefix, each on the previous result."""
    out = c
    for p in prefixes:
        out = remove_first(out, p)
    return out


def lamports_to_sol(c: Column) -> Column:
    """Lamports to SOL as a double; NULL stays NULL."""
    return c.cast("double") / F.lit(LAMPORTS_PER_SOL)


def ratio_or_null(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when either side is NULL or zero."""
    return F.nullif(num, F.lit(0)).cast("double") / F.nullif(den, F.lit(0)).cast("double")


def ts_literal(when: _dt.datetime) -> Column:
    """A timestamp literal for an aware datetime, whatever the session zone."""
    if when.tzinfo is None:
        when = when.replace(tzinfo=_dt.timezone.utc)
    micros = int(when.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def epoch_seconds(when: _dt.datetime) -> int:
    if when.tzinfo is None:
        when = when.replace(tzinfo=_dt.timezone.utc)
    return int(when.timestamp())


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_day_of_epoch(seconds: Column) -> Column:
    """UTC calendar day of epoch seconds."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_hour_of_epoch(seconds: Column) -> Column:
    """Start of the UTC hour holding epoch seconds, as a timestamp."""
    return F.timestamp_seconds(F.floor(seconds / F.lit(3600)) * F.lit(3600))


# A zone stands after a time; in a date alone, the last part looks like one.
_ZONE_SUFFIX = r"(?i)\d[t ]\d.*(z|[+-]\d{2}(:?\d{2})?)$"


def iso_instant(text: Column) -> Column:
    """ISO-8601 text to a timestamp; text without a zone is read as UTC.

    Missing, empty or malformed text (for example ``TBA``) gives NULL, and so
    does a time without a date, which a cast would put on the current day.
    """
    dated = text.rlike(r"^\s*\d{4}-\d{2}-\d{2}")
    alone = text.rlike(r"^\s*\d{4}-\d{2}-\d{2}\s*$")
    return (F.when(alone, F.concat(F.trim(text), F.lit(" 00:00:00 UTC")).try_cast("timestamp"))
            .when(dated & text.rlike(_ZONE_SUFFIX), text.try_cast("timestamp"))
            .when(dated, F.concat(text, F.lit(" UTC")).try_cast("timestamp")))
