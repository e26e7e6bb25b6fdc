"""Timestamp expressions.  Review times are zone-less (TIMESTAMP_NTZ) throughout."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted review date layouts: YYYY-MM-DD, optionally followed by a space or
# 'T' and HH:MM:SS.
REVIEW_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$"

# Ledger stamps: ISO-8601 UTC, whole seconds, 'Z' suffix.
UTC_STAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_review_ts(date_text: Column | str) -> Column:
    """Parse a review date into TIMESTAMP_NTZ; NULL unless it is a real calendar instant."""
    text = _col(date_text)
    return F.when(
        text.rlike(REVIEW_DATE_TEXT),
        F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz"),
    )


def month_start(ts: Column | str) -> Column:
    """First instant of the timestamp's calendar month, as TIMESTAMP_NTZ.

    ``date_trunc`` would return a zoned timestamp, so the month is truncated
    on the date and cast back, which is zone-free.
    """
    return F.trunc(F.to_date(_col(ts)), "month").cast("timestamp_ntz")


def reprocess_cutoff(as_of: Column, months: int) -> Column:
    """First instant of the month that lies ``months`` calendar months before ``as_of``.

    Month subtraction clamps a day past the target month's end to its last day.
    """
    shifted = F.add_months(F.to_date(as_of), -int(months))
    return F.trunc(shifted, "month").cast("timestamp_ntz")


def cutoff_value(as_of: _dt.datetime, months: int) -> _dt.datetime:
    """The reprocess cutoff computed on the driver for a scalar clock."""
    year, month = as_of.year, as_of.month - int(months)
    while month <= 0:
        month += 12
        year -= 1
    return _dt.datetime(year, month, 1)


def utc_stamp(ts: Column) -> Column:
    """ISO-8601 UTC text with whole seconds and a 'Z' suffix for a zone-less UTC instant."""
    return F.date_format(ts, UTC_STAMP_FORMAT)