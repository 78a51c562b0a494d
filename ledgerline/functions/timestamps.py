"""Zoneless timestamps from ISO text, and whole-second rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text: date, 'T' or a space, time, an optional fraction of up to six digits,
# then an optional 'Z' or +HH:MM / -HH:MM offset that is ignored (wall clock kept).
ISO_PATTERN = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"


def parse_ntz(text: Column) -> Column:
    """ISO text to ``timestamp_ntz``; unreadable text (or an impossible date) is null.

    One regex validates, one rewrites to 'YYYY-MM-DD HH:MM:SS[.ffffff]' without the zone.
    """
    wall = F.regexp_replace(text, ISO_PATTERN, "$1 $2$3")
    return F.when(F.regexp_like(text, F.lit(ISO_PATTERN)), wall.try_cast("timestamp_ntz"))


def whole_seconds_text(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS', 24-hour clock, fraction dropped (not rounded)."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def year_month(ts: Column) -> tuple[Column, Column]:
    """Calendar year and month of a zoneless timestamp as ints."""
    return F.year(ts).cast("int"), F.month(ts).cast("int")


def minutes_between(start: Column, end: Column) -> Column:
    """(end - start) in minutes as a double, negative values kept, microseconds exact."""
    micros = F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))
    return micros.cast("double") / F.lit(60_000_000.0)
