"""Calendar expressions used by the daily and monthly KPIs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from platewise.functions.numeric import col_of

# English three-letter weekday names in calendar order, Monday first.
WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def weekday_abbrev(date_col: Column | str) -> Column:
    """English three-letter weekday (Mon..Sun) of a date."""
    return F.date_format(col_of(date_col), "E")


def weekday_index(name_col: Column | str) -> Column:
    """Position 0..6 (Mon..Sun) of a three-letter weekday name; null for anything else."""
    mapping = F.create_map(*[x for i, d in enumerate(WEEKDAYS) for x in (F.lit(d), F.lit(i))])
    return mapping[col_of(name_col)]


def month_key(date_col: Column | str) -> Column:
    """Month of a date as 'yyyy-MM' (text order is time order)."""
    return F.date_format(col_of(date_col), "yyyy-MM")


def utc_date(ts_col: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_of(ts_col)) / 86400).cast("int"))
