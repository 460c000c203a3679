"""Expressions over the written purchase time ``yyyy-MM-dd HH:mm:ss+hhmm``.

The text is valid only in exactly that shape, with ``+`` or ``-`` and four
offset digits, and when it names a real date and time. The instant is the
local time minus the offset; it does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.functions._util import as_col

WRITTEN_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{4}\z"
WRITTEN_TIME_FORMAT = "yyyy-MM-dd HH:mm:ssZ"


def written_instant(c: Column | str) -> Column:
    """The instant of a written time as a timestamp; NULL when invalid."""
    text = as_col(c)
    return F.when(
        text.rlike(WRITTEN_TIME_PATTERN),
        F.try_to_timestamp(text, F.lit(WRITTEN_TIME_FORMAT)),
    )


def valid_written_time(c: Column | str) -> Column:
    return written_instant(c).isNotNull()


def offset_minutes(c: Column | str) -> Column:
    """Signed offset of a valid written time in minutes (``+0300`` is 180)."""
    text = as_col(c)
    sign = F.when(F.substring(text, 20, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    minutes = F.substring(text, 21, 2).try_cast("int") * 60 + F.substring(text, 23, 2).try_cast("int")
    return F.when(valid_written_time(text), sign * minutes).cast("int")


def written_hour(c: Column | str) -> Column:
    """Hour of the written local time; NULL when the text is not valid."""
    text = as_col(c)
    return F.when(valid_written_time(text), F.substring(text, 12, 2).try_cast("int"))
