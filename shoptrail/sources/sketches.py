"""Distinct buyers per day and country, stored as small sketches that merge.

A sketch is a HyperLogLog summary: its size is bounded however many buyers it
covers, repeated buyers change nothing, and sketches of different days merge to
that of all their buyers. With 2^14 registers a sketch takes at most about 8 KB
and its estimate has a standard error of 0.8%.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LOG_REGISTERS = 14
SCHEMA = "country string, buyers_sketch binary, dt string"


def real_day(dt: str) -> Column:
    """The date that a ``yyyy-MM-dd`` text names, NULL for any other text."""
    return F.when(F.col(dt).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col(dt).try_cast("date"))


def store_daily_buyers(buyers: DataFrame, path: str) -> None:
    """Store a sketch for each ``dt`` and ``country`` of ``buyers`` (``dt, country, buyer``).

    Only the days in ``buyers`` are written, replacing what was stored of them, so
    a new day adds only its own sketches and a repeated run changes nothing.
    """
    daily = buyers.groupBy("country", "dt").agg(F.hll_sketch_agg("buyer", F.lit(LOG_REGISTERS)).alias("buyers_sketch"))
    writer = daily.select("country", "buyers_sketch", "dt").write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(path)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(path)


def buyers_between(spark: SparkSession, path: str, first: str, last: str) -> DataFrame:
    """Estimated distinct buyers per country from ``first`` to ``last``, both included."""
    days = _stored(spark, path).where(F.col("dt").between(first, last))
    return days.groupBy("country").agg(F.hll_sketch_estimate(F.hll_union_agg("buyers_sketch")).alias("buyers"))


def trailing_buyers(spark: SparkSession, path: str, dts: list[str], days: int = 28) -> DataFrame:
    """Estimated distinct buyers per country in the ``days`` calendar days up to each of ``dts``.

    Days are windowed by country, so the rows that meet are those of the calendar.
    Countries without a buyer in those days have no row.
    """
    stored = _stored(spark, path).withColumn("own", F.lit(True))
    asked = stored.select("country").distinct().select("country", F.lit(None).cast("binary").alias("buyers_sketch"), F.explode(F.lit(dts)).alias("dt"), F.lit(False).alias("own"))
    back = Window.partitionBy("country").orderBy(F.unix_date(real_day("dt"))).rangeBetween(1 - days, 0)
    merged = stored.unionByName(asked).withColumn("merged", F.hll_union_agg("buyers_sketch").over(back)).withColumn("known", F.count("buyers_sketch").over(back))
    return merged.where(~F.col("own") & (F.col("known") > 0)).select("dt", "country", F.hll_sketch_estimate("merged").alias("buyers"))
