"""Reports on hand-written purchases (made up for the test), and their plans."""

from __future__ import annotations

import pytest

from shoptrail.operators.geo import country_index
from shoptrail.plans import reports
from tests.test_ranges import _dims

PURCHASES = [
    ("Set A", 100.0, "2018-10-19 23:59:59+0300", "TV", "10.0.0.0", "2018-10-19"),
    ("Set A", 100.0, "2018-10-20 00:00:00+0300", "TV", "10.0.0.255", "2018-10-20"),
    ("Set B", 250.5, "2018-10-20 01:30:00+0300", "TV", "10.0.1.127", "2018-10-20"),
    ("Cam ", 40.0, "2018-10-20 12:00:00+0300", "CAMERA", "10.0.1.128", "2018-10-20"),
    ("Cam", 40.0, "2018-10-21 12:00:00+0300", "CAMERA", "10.0.4.1", "2018-10-21"),
    ("Iron X", 5.0, "2018-10-21 12:00:00+0300", "IRON", "10.0.5.1", "2018-10-21"),
    ("Iron 2018-1-5", 5.0, "2018-10-21 12:00:00+0300", "IRON", "200.1.255.255", "2018-10-21"),
]
SCHEMA = "product_name string, price float, purchase_dt string, category string, ip_address string, dt string"


@pytest.fixture()
def purchases(spark):
    return spark.createDataFrame(PURCHASES, SCHEMA)


def test_top_categories_break_ties_by_name(purchases):
    assert [tuple(r) for r in reports.top_categories(purchases, 2).collect()] == [("TV", 3), ("CAMERA", 2)]


def test_top_products_per_category(purchases):
    got = sorted(tuple(r) for r in reports.top_products_per_category(purchases, 1).collect())
    assert got == [("CAMERA", "Cam", 1), ("IRON", "Iron 2018-1-5", 1), ("TV", "Set A", 2)]


def test_top_countries_by_spend(spark, purchases):
    index = country_index(*_dims(spark))
    got = [tuple(r) for r in reports.top_countries_by_spend(purchases, index).collect()]
    assert got == [("New Bravo", 250.5), ("Alpha", 200.0), ("", 45.0), ("Charlie, Écho", 5.0)]


def test_null_category_is_a_group(spark):
    rows = [("A", 1.0, None, None, None, "d"), ("A", 1.0, None, None, None, "d"), ("B", None, None, "X", None, "d")]
    df = spark.createDataFrame(rows, SCHEMA)
    assert sorted((tuple(r) for r in reports.category_counts(df).collect()), key=str) == sorted([(None, 2), ("X", 1)], key=str)
    top = reports.top_products_by_spend_per_category(df).collect()
    assert sorted(((r.category, r.product_name, r.total_sum) for r in top), key=str) == sorted(
        [(None, "A", 2.0), ("X", "B", None)], key=str
    )


def test_per_group_limit_is_planned_before_the_shuffle(purchases):
    plan = reports.top_products_per_category(purchases, 1)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_day_range_filter_reaches_the_scan(spark, purchases, tmp_dir):
    purchases.write.partitionBy("dt").parquet(tmp_dir + "/p")
    stored = spark.read.parquet(tmp_dir + "/p")
    plan = reports.top_categories_for_days(stored, "2018-10-20", "2018-10-20")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan
    got = [tuple(r) for r in reports.top_categories_for_days(stored, "2018-10-20", "2018-10-20").collect()]
    assert got == [("TV", 2), ("CAMERA", 1)]


def test_rollup_levels_add_up(spark, purchases):
    index = country_index(*_dims(spark), location_columns=("continent_name",))
    rows = reports.continent_spend_rollup(purchases, index).collect()
    total = [r for r in rows if r.level == "all"]
    assert len(total) == 1 and total[0].purchases == 6
    assert sum(r.purchases for r in rows if r.level == "continent") == 6
    assert sum(r.purchases for r in rows if r.level == "country") == 6
