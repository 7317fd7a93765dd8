"""Version dates: the created text of the last version, its year and date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def latest_created(versions: Column) -> Column:
    """``created`` of the last element of ``versions`` (not the greatest date)."""
    return F.try_element_at(versions, F.lit(-1)).getField("created")


def year_of(created: Column) -> Column:
    """The fourth space-separated field of a created text as an integer."""
    field = F.split_part(created, F.lit(" "), F.lit(4))
    return F.when(field.rlike(r"^[+-]?[0-9]+$"), field.try_cast("int"))


def date_of(created: Column) -> Column:
    """Characters 6 to 16, trimmed, read as day, month abbreviation and year."""
    return F.try_to_date(F.trim(F.substring(created, 6, 11)), "d MMM yyyy")


def utc_day(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
