"""The producer's rules for a purchase line, as boolean columns.

A good line has exactly five comma-separated fields; a plain decimal price;
a written time ``yyyy-MM-dd HH:mm:ss+hhmm`` that is a real instant inside the
sales window; a category from the catalogue; and a dotted IPv4 address.
Nothing is trimmed and a missing field fails its rule. Checking is opt-in:
the purchase table itself stays lenient.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.address import valid_ipv4
from shoptrail.functions.lines import line_field, line_fields, valid_price_text
from shoptrail.functions.times import written_instant
from shoptrail.operators.checks import broadcast_if_bounded

RULES = ("fields_ok", "price_ok", "time_ok", "window_ok", "category_ok", "address_ok")

# Failure counter names, one per rule, in rule order.
FAILURES = ("bad_fields", "bad_price", "bad_time", "outside_window", "bad_category", "bad_address")

# The sales window checked by default, in UTC, both ends included.
DEFAULT_WINDOW = (_dt.datetime(2018, 8, 31, 0, 0, 0), _dt.datetime(2018, 10, 28, 0, 0, 0))


def _utc_seconds(t: _dt.datetime) -> int:
    return int(t.replace(tzinfo=_dt.timezone.utc).timestamp())


def rule_columns(value: Column, window: tuple[_dt.datetime, _dt.datetime] = DEFAULT_WINDOW) -> dict[str, Column]:
    """Every rule except the catalogue check, which needs a join."""
    instant = written_instant(line_field(value, 3))
    secs = F.unix_timestamp(instant)
    start, end = (_utc_seconds(t) for t in window)
    return {
        "fields_ok": F.size(line_fields(value)) == 5,
        "price_ok": valid_price_text(line_field(value, 2)),
        "time_ok": instant.isNotNull(),
        "window_ok": F.coalesce((secs >= start) & (secs <= end), F.lit(False)),
        "address_ok": valid_ipv4(line_field(value, 5)),
    }


def validate_lines(
    lines: DataFrame,
    categories: DataFrame,
    value_col: str = "value",
    window: tuple[_dt.datetime, _dt.datetime] = DEFAULT_WINDOW,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Add one boolean per rule and ``valid`` to every line.

    ``categories`` has a ``category`` column of catalogue codes; it is
    reduced to distinct codes and broadcast only if its measured size is small.
    """
    codes = categories.select(F.col("category").alias("_code")).where(F.col("_code").isNotNull()).distinct()
    codes = broadcast_if_bounded(codes.withColumn("_known", F.lit(True)))
    value = F.col(value_col)
    rules = rule_columns(value, window)
    base = lines.select(*keep, value_col, *[c.alias(n) for n, c in rules.items()], line_field(value, 4).alias("_cat"))
    flagged = base.join(codes, base["_cat"] == codes["_code"], "left")
    cols = {n: F.col(n) for n in rules}
    cols["category_ok"] = F.coalesce(F.col("_known"), F.lit(False))
    valid = cols["fields_ok"]
    for n in RULES[1:]:
        valid = valid & cols[n]
    out_keep = [c for c in keep if c != value_col]
    return flagged.select(value_col, *out_keep, *[cols[n].alias(n) for n in RULES], valid.alias("valid"))


def failed_rules(flagged: DataFrame) -> Column:
    """Array of the names of the rules a flagged line fails."""
    return F.filter(
        F.array(*[F.when(~F.col(n), F.lit(n)) for n in RULES]),
        lambda x: x.isNotNull(),
    )


def quality_summary(flagged: DataFrame) -> DataFrame:
    """One row: total lines, failures per rule and valid lines."""
    return flagged.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(~F.col(r)).alias(f) for r, f in zip(RULES, FAILURES)],
        F.count_if(F.col("valid")).alias("valid"),
    )
