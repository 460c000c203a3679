"""Timelines against plain loops, and daily sketches against exact counts. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F
from shoptrail.sources.sketches import buyers_between, store_daily_buyers, trailing_buyers

START = dt.datetime(2018, 10, 1)


def test_sketches_answer_any_range_of_days(spark, tmp_dir):
    # Each day has 3,000 buyers, 1,000 of them new; day 4 has none.
    days = {d: range(1000 * d, 1000 * d + 3000) for d in (1, 2, 3, 5)}
    buyers = spark.createDataFrame([(f"2018-10-0{d}", d) for d in days], "dt string, d long")
    buyers = buyers.select("dt", F.lit("Alfa").alias("country"), F.explode(F.sequence(F.col("d") * 1000, F.col("d") * 1000 + 2999)).alias("buyer"))
    path = os.path.join(tmp_dir, "sketches")
    store_daily_buyers(buyers.where("dt < '2018-10-05'").union(buyers.where("dt = '2018-10-01'")), path)
    stored = {name: os.listdir(os.path.join(path, name)) for name in os.listdir(path) if name.startswith("dt=")}
    store_daily_buyers(buyers.where("dt = '2018-10-05'"), path)
    assert all(os.listdir(os.path.join(path, name)) == files for name, files in stored.items())
    near = lambda estimate, ids: abs(estimate - len(set(ids))) <= 0.05 * len(set(ids))
    assert near(buyers_between(spark, path, "2018-10-02", "2018-10-05").first()["buyers"], [*days[2], *days[3], *days[5]])
    got = {r["dt"]: r["buyers"] for r in trailing_buyers(spark, path, ["2018-10-01", "2018-10-04", "2018-10-05", "2018-10-09"], days=3).collect()}
    assert got.keys() == {"2018-10-01", "2018-10-04", "2018-10-05"}
    assert near(got["2018-10-01"], days[1]) and near(got["2018-10-04"], [*days[2], *days[3]]) and near(got["2018-10-05"], [*days[3], *days[5]])
