"""The reporting table, repairs of stored lines and kept reports. All lines are made up."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from shoptrail.operators.geo import country_index
from shoptrail.plans.reporting import build_reporting_table, repair_stored_lines, repaired_lines
from tests.test_ranges import _dims

GOOD = ["Set A,100.005,2018-10-19 23:59:59+0300,TV,010.0.0.0", "Set A,1,2018-10-19 00:00:00-0500,TV,99.0.0.0", "Set A,1,2018-10-19 00:00:00-0500,TV,99.0.0.0"]
BAD = ["", "Short,1.0", "Set A,1,2018-10-19 00:00:00-0500,TV,10.0.0.0\r", "Set A,x,2018-10-20 00:00:00-0500,TV,10.0.0.0"]


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_every_line_is_stored_or_quarantined(spark, tmp_dir):
    table, quarantine = os.path.join(tmp_dir, "table"), os.path.join(tmp_dir, "quarantine")
    products = spark.createDataFrame([("TV",)], "category string")
    for _ in range(2):  # a repeated build adds nothing
        stored = build_reporting_table(_lines(spark, GOOD + BAD), products, country_index(*_dims(spark)), table, quarantine)
        assert sorted((str(r["price"]), r["purchase_ts"].hour, r["country"] is None, r["dt"]) for r in stored.collect()) == [
            ("1.00", 5, True, "2018-10-19"), ("1.00", 5, True, "2018-10-19"), ("100.01", 20, False, "2018-10-19")
        ]
        assert sorted(r[0] for r in spark.read.option("lineSep", "\n").text(quarantine).collect()) == sorted(BAD)


def test_repaired_lines_move_once(spark):
    # Made-up lines: one is missing twice, one is stored too often, one is only in another day's folder.
    stored = [("a", "2018-10-01")] * 3 + [("b", "2018-10-01")] * 25_000 + [("c", "2018-10-02"), ("", "unknown")]
    found = [("a", "2018-10-01", 5, 3), ("b", "2018-10-01", 24_999, 25_000), ("c", "2018-10-01", 0, 1), ("d", "2018-10-02", 1, 0)]
    right = repaired_lines(spark.createDataFrame(stored, "value string, dt string"), spark.createDataFrame(found, "value string, dt string, received bigint, stored bigint"))
    assert right._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    counts = {(row["dt"], row["value"]): row["count"] for row in right.groupBy("dt", "value").count().collect()}
    assert counts == {("2018-10-01", "a"): 5, ("2018-10-01", "b"): 24_999, ("2018-10-02", "c"): 1, ("2018-10-02", "d"): 1, ("unknown", ""): 1}
