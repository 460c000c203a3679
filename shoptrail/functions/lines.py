"""Purchase line expressions.

A purchase line is ``product_name,price,purchase_dt,category,ip_address``
with no header, quoting or escaping. Fields are taken by position after a
split at every comma: missing fields are NULL, extra ones are ignored and
nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.functions._util import as_col

LINE_FIELDS = ("product_name", "price", "purchase_dt", "category", "ip_address")

PRICE_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# First date-like run in a text: 1-4 digit year, 1-2 digit month and day.
DAY_PATTERN = r"([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})"

UNKNOWN_DAY = "unknown"


def line_fields(c: Column | str) -> Column:
    """Array of all comma-separated fields of a line."""
    return F.split(as_col(c), ",", -1)


def line_field(c: Column | str, position: int) -> Column:
    """Field ``position`` (1-based) of a line; NULL when the line is shorter."""
    return F.get(line_fields(c), position - 1)


def valid_price_text(c: Column | str) -> Column:
    """Optional sign, digits, then optionally a point and digits."""
    return F.coalesce(as_col(c).rlike(PRICE_PATTERN), F.lit(False))


def parse_price(c: Column | str, dtype: str = "decimal(18,2)") -> Column:
    """Price text to a decimal rounded half up; NULL if not a number or too big."""
    text = as_col(c)
    return F.when(valid_price_text(text), text.try_cast(dtype))


def price_text(c: Column | str) -> Column:
    """Float price as the decimal text the producer writes, e.g. ``22940.0``.

    Java prints large and tiny floats with an exponent; in those the point is
    moved, so the digits stay the shortest that read back as the same float.
    """
    text = as_col(c).cast("string")
    sign = F.regexp_extract(text, "^-", 0)
    digits = F.concat(F.regexp_extract(text, r"([0-9])\.", 1), F.regexp_extract(text, r"\.([0-9]*[1-9])?0*E", 1))
    exponent = F.substring_index(text, "E", -1).try_cast("int")
    padded = F.rpad(digits, F.greatest(exponent + 2, F.length(digits)), "0")
    large = F.concat(F.substr(padded, F.lit(1), exponent + 1), F.lit("."), F.substr(padded, exponent + 2))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    return F.when(text.contains("E"), F.concat(sign, F.when(exponent < 0, small).otherwise(large))).otherwise(text)


def event_day(c: Column | str) -> Column:
    """Day ``yyyy-MM-dd`` of the first date-like run in a text.

    The run is read as year-month-day whatever the padding, so ``2018-9-5``
    gives ``2018-09-05``. No run, a NULL text, or an impossible date in the
    first run gives ``'unknown'``; a later run is never tried and offsets
    are ignored.
    """
    text = as_col(c)
    # One regex match per row; its three parts are split off the matched text.
    parts = F.split(F.regexp_extract(text, DAY_PATTERN, 0), "-")
    y, m, d = F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)
    yi, mi, di = y.try_cast("int"), m.try_cast("int"), d.try_cast("int")
    month_ok = (yi >= 1) & (mi >= 1) & (mi <= 12) & (di >= 1)
    first_of_month = F.when(month_ok, F.make_date(yi, mi, F.lit(1)))
    day_ok = month_ok & (di <= F.dayofmonth(F.last_day(first_of_month)))
    text_day = F.concat_ws("-", F.lpad(yi.cast("string"), 4, "0"), F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.when(F.coalesce(day_ok, F.lit(False)), text_day).otherwise(F.lit(UNKNOWN_DAY))
