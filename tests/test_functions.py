"""Column expressions: addresses, networks, event days, written times, prices."""

from __future__ import annotations

import ipaddress
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoptrail.functions.address import ip_to_number, number_to_ip, parse_network
from shoptrail.functions.lines import event_day, parse_price, price_text
from shoptrail.functions.times import offset_minutes, written_hour, written_instant


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_address_numbers(spark):
    cases = {
        "10.0.0.0": 167772160,
        "255.255.255.255": 4294967295,
        "0.0.0.0": 0,
        "010.000.000.001": 167772161,
        "00000000010.1.2.3": 167838211,
        "10.0.0": None,
        "10.0.0.0.0": None,
        "10.0.0.256": None,
        "::1": None,
        " 10.0.0.1": None,
        "10.0.0.1 ": None,
        "10.0.0.1\r": None,
        "+10.0.0.1": None,
        "10.0.0.-1": None,
        "": None,
        None: None,
    }
    got = _one(spark, ip_to_number, list(cases))
    assert dict(zip(cases, got)) == cases


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2**32 - 1), min_size=1, max_size=40))
def test_address_round_trip_agrees_with_ipaddress(spark, numbers):
    texts = [str(ipaddress.IPv4Address(n)) for n in numbers]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    rows = df.select(ip_to_number("v").alias("n"), number_to_ip(ip_to_number("v")).alias("t")).collect()
    assert [r["n"] for r in rows] == numbers
    assert [r["t"] for r in rows] == texts


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2**32 - 1), st.integers(0, 32)), min_size=1, max_size=30))
def test_networks_agree_with_ipaddress(spark, nets):
    texts = [f"{ipaddress.IPv4Address(n)}/{p}" for n, p in nets]
    rows = spark.createDataFrame([(t,) for t in texts], "v string").select(parse_network("v").alias("r")).collect()
    for text, row in zip(texts, rows):
        net = ipaddress.IPv4Network(text, strict=False)
        assert (row.r.ip_start, row.r.ip_end, row.r.prefix) == (
            int(net.network_address),
            int(net.broadcast_address),
            net.prefixlen,
        )


def test_malformed_networks(spark):
    got = _one(spark, parse_network, ["10.0.0.0/33", "10.0.0/8", "10.0.0.0", "300.0.0.0/8", "10.0.0.0/8 "])
    assert got == [None] * 5


def test_event_days(spark):
    cases = {
        "2018-10-20 12:00:00+0300": "2018-10-20",
        "2018-9-5 01:00:00+0300": "2018-09-05",
        "18-1-2": "0018-01-02",
        "2018-13-45 12:00:00+0300": "unknown",
        "2018-02-29 00:00:00+0000": "unknown",
        "2016-02-29 00:00:00+0000": "2016-02-29",
        "12345-1-2": "2345-01-02",
        "no date here": "unknown",
        "": "unknown",
        None: "unknown",
    }
    assert dict(zip(cases, _one(spark, event_day, list(cases)))) == cases


def test_written_times(spark):
    import datetime as dt

    values = [
        "2018-10-20 12:00:00+0300",
        "2018-10-20 12:00:00-0500",
        "2018-02-30 12:00:00+0300",
        "2018-10-20T12:00:00+0300",
        "2018-10-20 12:00:00",
        "2018-10-20 24:00:00+0300",
        "2018-10-20 12:00:00+0300\r",
        None,
    ]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(
        written_instant("v").alias("ts"), offset_minutes("v").alias("off"), written_hour("v").alias("h")
    ).collect()
    assert rows[0].ts == dt.datetime(2018, 10, 20, 9, 0) and rows[0].off == 180 and rows[0].h == 12
    assert rows[1].ts == dt.datetime(2018, 10, 20, 17, 0) and rows[1].off == -300
    assert all(r.ts is None and r.off is None and r.h is None for r in rows[2:])


def test_prices(spark):
    cases = {
        "22940.0": Decimal("22940.00"),
        "1.005": Decimal("1.01"),
        "-2.345": Decimal("-2.35"),
        "+5": Decimal("5.00"),
        "7": Decimal("7.00"),
        "5.": None,
        ".5": None,
        "1e5": None,
        "abc": None,
        "": None,
        " 5": None,
        "99999999999999999999.5": None,
        None: None,
    }
    assert dict(zip(cases, _one(spark, parse_price, list(cases)))) == cases


def test_price_text_has_no_exponent(spark):
    got = _one(spark, price_text, [22940.0, 12345678.0, 0.5, None], "float")
    assert got == ["22940.0", "12345678.0", "0.5", None]
