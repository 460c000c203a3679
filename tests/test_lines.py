"""Purchase line parsing, the wire format and the producer's rules.

Lines here are made up for the test; the bad ones are damaged on purpose.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal
from hypothesis import strategies as st

from shoptrail.functions.lines import price_text
from shoptrail.operators import quality


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


field = st.text(alphabet=st.characters(blacklist_characters=",\n", blacklist_categories=("Cs",)), max_size=12).filter(
    lambda s: s != "\\N"
)


BAD = {
    "Set A,1.0,2018-10-20 12:00:00+0300,TV,10.0.0.1": set(),
    "Set A,100.0": {"fields_ok", "time_ok", "window_ok", "category_ok", "address_ok"},
    "Set A,1.0,2018-10-20 12:00:00+0300,TV,10.0.0.1,x": {"fields_ok"},
    "Set A,abc,2018-10-20 12:00:00+0300,TV,10.0.0.1": {"price_ok"},
    "Set A,1.0,2018-13-45 12:00:00+0300,TV,10.0.0.1": {"time_ok", "window_ok"},
    "Set A,1.0,2017-09-01 12:00:00+0300,TV,10.0.0.1": {"window_ok"},
    "Set A,1.0,2018-10-20 12:00:00+0300,tv,10.0.0.1": {"category_ok"},
    "Set A,1.0,2018-10-20 12:00:00+0300,TV,10.0.0.256": {"address_ok"},
    "Set A,1.0,2018-10-28 03:00:00+0300,TV,10.0.0.1": set(),
    "Set A,1.0,2018-10-28 03:00:01+0300,TV,10.0.0.1": {"window_ok"},
    "": {"fields_ok", "price_ok", "time_ok", "window_ok", "category_ok", "address_ok"},
}


def test_rules(spark):
    cats = spark.createDataFrame([("TV",), ("CAMERA",), ("TV",)], "category string")
    flagged = quality.validate_lines(_lines(spark, list(BAD)), cats).collect()
    got = {r.value: {n for n in quality.RULES if not r[n]} for r in flagged}
    assert got == BAD
    assert {r.value: r.valid for r in flagged} == {k: not v for k, v in BAD.items()}
    summary = quality.quality_summary(quality.validate_lines(_lines(spark, list(BAD)), cats)).first()
    assert summary.total == len(BAD) and summary.valid == 2 and summary.bad_fields == 3


def test_failed_rule_names(spark):
    cats = spark.createDataFrame([("TV",)], "category string")
    flagged = quality.validate_lines(_lines(spark, ["Set A,abc,2018-10-20 12:00:00+0300,tv,10.0.0.1"]), cats)
    assert flagged.select(quality.failed_rules(flagged)).first()[0] == ["price_ok", "category_ok"]


def test_window_ends_are_included():
    assert quality.DEFAULT_WINDOW == (dt.datetime(2018, 8, 31), dt.datetime(2018, 10, 28))


def test_price_text_reads_back_and_has_no_exponent(spark):
    prices = [0.0005, 1e11, -2.5e-10, 1e-45, 3.4028235e38, 12345678.0, 1.5e7, 22940.0, 0.0, -1.0]
    df = spark.createDataFrame([(p,) for p in prices], "p float").select("p", price_text("p").alias("text"), price_text("p").cast("float").alias("back"))
    rows = df.collect()
    assert all(r.p == r.back and re.fullmatch(r"-?[0-9]+\.[0-9]+", r.text) for r in rows)
    assert [rows[0].text, rows[5].text, rows[6].text, rows[7].text] == ["0.0005", "12345678.0", "15000000.0", "22940.0"]
