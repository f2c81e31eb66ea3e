"""Helpers for dates, ISO weeks and snapshot timestamps, independent of the session time zone."""

import re
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tierfill.functions.columns import ColumnOrName, as_column

# The feeds use two date formats: yyyy-MM-dd, and M/d/yy with the year read as 20yy.
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_SHORT_FIELDS = "([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})"
_SHORT_DATE = rf"\A{_SHORT_FIELDS}\z"

# 1970-01-01 was a Thursday, three days after the Monday that starts week index 0.
_EPOCH_WEEKDAY = 3


def parse_date(text: ColumnOrName) -> Column:
    """Parse ``text`` as yyyy-MM-dd or M/d/yy, returning null for other formats or invalid dates."""
    text = as_column(text)
    reordered = F.regexp_replace(text, _SHORT_DATE, "20$3-$1-$2")
    normalized = F.when(text.rlike(_ISO_DATE), text).when(
        text.rlike(_SHORT_DATE), reordered
    )
    return normalized.try_cast("date")


def as_datetime(value: datetime | date | str | None) -> datetime | None:
    """Convert ``value`` to a datetime. Strings that aren't valid ISO or M/d/yy return ``None``."""
    if isinstance(value, str):
        try:
            if short_match := re.fullmatch(_SHORT_FIELDS, value):
                return datetime(
                    2000 + int(short_match[3]), int(short_match[1]), int(short_match[2])
                )
            return datetime.fromisoformat(value)
        except ValueError:
            return None
    is_date_only = isinstance(value, date) and not isinstance(value, datetime)
    return datetime.combine(value, time()) if is_date_only else value


def as_date(df: DataFrame, column: str) -> Column:
    """Convert a string, date or timestamp ``column`` of ``df`` to a date."""
    is_string = isinstance(df.schema[column].dataType, StringType)
    return parse_date(column) if is_string else F.col(column).cast("date")


def iso_week(date_col: ColumnOrName) -> Column:
    """Return a week label like ``2026-W05``, using the ISO year so labels sort chronologically."""
    year = F.extract(F.lit("YEAROFWEEK"), date_col).cast("string")
    week = F.weekofyear(date_col).cast("string")
    return F.concat(F.lpad(year, 4, "0"), F.lit("-W"), F.lpad(week, 2, "0"))


def week_index(date_col: ColumnOrName) -> Column:
    """Return a sequential ISO week index that increments each Monday, for calendar arithmetic."""
    return F.floor((F.unix_date(date_col) + _EPOCH_WEEKDAY) / 7).cast("int")


def week_label(index: ColumnOrName) -> Column:
    """Convert a :func:`week_index` to its :func:`iso_week` label."""
    return iso_week(F.date_from_unix_date(as_column(index) * 7 - _EPOCH_WEEKDAY))


def snapshot_stamp(timestamp: datetime) -> str:
    """Format ``timestamp`` for use in a snapshot file name."""
    return f"{timestamp:%Y%m%d_%H%M%S}"
