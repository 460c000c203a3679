"""Reports that follow prices, buyers and countries through time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.address import ip_to_number
from shoptrail.functions.times import written_instant
from shoptrail.operators.geo import with_known_country
from shoptrail.operators.ranges import RangeIndex
from shoptrail.operators.timelines import count_overlaps, joined_hours, visits, with_last_value
from shoptrail.sources.sketches import real_day


def with_instant(purchases: DataFrame) -> DataFrame:
    """Add ``at``, the instant of the written time.

    It passes through a generator, so the optimizer doesn't copy the parsing into
    every filter and key that uses it.
    """
    return purchases.withColumn("at", F.explode(F.array(written_instant("purchase_dt"))))


def previous_price_paid(purchases: DataFrame) -> DataFrame:
    """Every purchase with the last earlier price paid for the same product.

    Of several prices at that instant the highest counts. Purchases without a
    readable time, and the first of a product, have NULL; a purchase without a
    price gets the previous one but is never it.
    """
    timed = with_instant(purchases.select("product_name", "purchase_dt", "price", "dt"))
    points = timed.where(F.col("at").isNotNull()).groupBy("product_name", "at").agg(F.max("price").alias("highest"))
    paid = F.when(F.col("highest").isNotNull(), F.struct(F.col("at").alias("ts"), F.col("highest").alias("price")))
    earlier = with_last_value(points, ["product_name"], "at", paid, "previous").select(
        F.col("product_name").alias("_name"), F.col("at").alias("_at"), "previous"
    )
    found = timed.join(earlier, F.col("product_name").eqNullSafe(F.col("_name")) & (F.col("at") == F.col("_at")), "left")
    return found.select(
        "product_name", "purchase_dt", "price", "dt", F.col("previous.ts").alias("previous_ts"), F.col("previous.price").alias("previous_price")
    )


def visits_in_busy_periods(purchases: DataFrame, factor: int = 2) -> DataFrame:
    """Each category's busy periods and the buyer visits that overlap them.

    An hour is busy with more than ``factor`` times the category's mean purchases
    per hour, over the hours in which it has any. NULL categories and unreadable
    times have none. Visits are those of all categories together.
    """
    timed = with_instant(purchases.select("category", "ip_address", "purchase_dt")).where(F.col("at").isNotNull())
    hour = F.floor(F.unix_seconds("at") / 3600).alias("hour")
    hours = timed.where(F.col("category").isNotNull()).groupBy("category", hour).agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("category")
    busy = hours.where("n IS NOT NULL").withColumns({"all": F.sum("n").over(whole), "active": F.count("n").over(whole)})
    periods = joined_hours(busy.where(F.col("n") * F.col("active") > factor * F.col("all")), ["category"])
    events = timed.select(ip_to_number("ip_address").alias("buyer"), "at", F.lit(None).cast("decimal(18,2)").alias("price"))
    spans = visits(events).select(F.col("visit_start").alias("start_at"), F.col("visit_end").alias("end_at"))
    moment = lambda hour: F.timestamp_seconds(hour * 3600)
    return count_overlaps(periods, spans).select(
        "category", moment(F.col("first_hour")).alias("period_start"), moment(F.col("last_hour") + 1).alias("period_end"), "visits"
    )


def country_spend_trend(purchases: DataFrame, index: RangeIndex, days: int = 7) -> DataFrame:
    """Spend per country over the last ``days`` calendar days up to each day, and over as many before.

    There is a row for every day with purchases of the country; days without any
    still count as days. Rows whose ``dt`` is no date are left out. A sum is NULL
    when its days hold no price.
    """
    dated = with_known_country(purchases.withColumn("_date", real_day("dt")).where(F.col("_date").isNotNull()), index)
    daily = dated.groupBy("country", "dt", F.unix_date("_date").alias("_day")).agg(F.sum(F.col("price").cast("double")).alias("_spend"))
    order = Window.partitionBy("country").orderBy("_day")
    return daily.select(
        "country",
        "dt",
        F.sum("_spend").over(order.rangeBetween(1 - days, 0)).alias("last_7_days"),
        F.sum("_spend").over(order.rangeBetween(1 - 2 * days, -days)).alias("previous_7_days"),
    )


def daily_buyers(purchases: DataFrame, index: RangeIndex) -> DataFrame:
    """``dt``, ``country`` and address number of every purchase with a real day and a known country."""
    dated = purchases.select("dt", "ip_address").where(real_day("dt").isNotNull())
    return with_known_country(dated, index, number_col="buyer").select("dt", "country", "buyer")
