"""The typed reporting table, and checks of stored lines against received ones."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.lines import line_field, parse_price
from shoptrail.functions.times import written_instant
from shoptrail.operators import quality
from shoptrail.operators.geo import enrich_country
from shoptrail.operators.ranges import RangeIndex
from shoptrail.sources.landing import DAYS_AT_ONCE, read_landed, tag_event_day

COPIES_AT_ONCE = 10_000
REPORTING = "product_name string, price decimal(18,2), purchase_ts timestamp, category string, ip_address string, country string, dt string"


def build_reporting_table(lines: DataFrame, products: DataFrame, index: RangeIndex, table: str, quarantine: str) -> DataFrame:
    """Store valid lines as typed purchases by day, and all others as they came.

    ``table`` becomes Parquet partitioned by ``dt``, the written day, and ``quarantine``
    text lines. Both are replaced, so a repeated build adds no row twice. Purchases
    whose address has no country stay, with NULL; a price too large for its type is
    NULL too. Returns the stored table.
    """
    flagged = quality.validate_lines(lines, products, keep=("value",))
    typed = flagged.where("valid").select(
        line_field("value", 1).alias("product_name"),
        parse_price(line_field("value", 2)).alias("price"),
        written_instant(line_field("value", 3)).alias("purchase_ts"),
        line_field("value", 4).alias("category"),
        line_field("value", 5).alias("ip_address"),
        F.substring(line_field("value", 3), 1, 10).alias("dt"),
    )
    located = enrich_country(typed, index).select("product_name", "price", "purchase_ts", "category", "ip_address", "country", "dt")
    located.hint("rebalance", "dt").write.mode("overwrite").partitionBy("dt").parquet(table)
    flagged.where("NOT valid").select("value").write.mode("overwrite").option("lineSep", "\n").text(quarantine)
    return lines.sparkSession.read.schema(REPORTING).parquet(table)


def copy_differences(received: DataFrame, stored: DataFrame) -> DataFrame:
    """Texts whose number of copies differs: ``value``, ``received`` and ``stored``.

    Copies are summed within tasks first, so a text that makes up much of the lines is no burden.
    """
    both = received.select("value", F.lit(1).alias("r"), F.lit(0).alias("s")).unionAll(stored.select("value", F.lit(0).alias("r"), F.lit(1).alias("s")))
    counted = both.groupBy("value").agg(F.sum("r").alias("received"), F.sum("s").alias("stored"))
    return counted.where("received <> stored")


def repaired_lines(stored: DataFrame, differences: DataFrame) -> DataFrame:
    """``value, dt`` of the stored lines with missing copies added and surplus ones taken out.

    Lines move once, to the task that gathers their day. Copies of a text are
    unfolded in blocks, so that no array grows with their number.
    """
    changes = differences.select("value", "dt", F.lit(0).alias("held"), (F.col("received") - F.col("stored")).alias("change"))
    both = stored.select("value", "dt", F.lit(1).alias("held"), F.lit(0).cast("bigint").alias("change")).unionAll(changes)
    counted = both.repartition("dt").groupBy("dt", "value").agg((F.sum("held") + F.sum("change")).alias("copies")).where("copies > 0")
    blocks = counted.select("value", "dt", "copies", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("copies") - 1, F.lit(COPIES_AT_ONCE))).alias("first"))
    return blocks.select("value", "dt", F.explode(F.array_repeat(F.lit(1), F.least(F.lit(COPIES_AT_ONCE), F.col("copies") - F.col("first")).cast("int")))).select("value", "dt")


def repair_stored_lines(spark: SparkSession, received: DataFrame, path: str, report: str) -> DataFrame:
    """Make the day folders under ``path`` hold exactly the received lines, copy for copy.

    Missing copies go to the folder of their event day and surplus ones leave it; days
    without a difference are not touched. The differences found, and the days as they
    should be, are first stored under ``report``. A run that stops while it replaces days
    is mended by the next one. Returns the differences as they were before the repair.
    """
    stored = read_landed(spark, path).select("value", "dt")
    tag_event_day(copy_differences(received, stored)).write.parquet(f"{report}/differences")
    found = spark.read.parquet(f"{report}/differences")
    days = [row["dt"] for row in found.select("dt").distinct().collect()]
    right = repaired_lines(stored.where(F.col("dt").isin(days)), found)
    right.write.option("lineSep", "\n").partitionBy("dt").text(f"{report}/days")

    def replace(dt: str) -> None:
        lines = read_landed(spark, f"{report}/days").where(F.col("dt") == dt).select("value")
        lines.write.mode("overwrite").option("lineSep", "\n").text(f"{path}/dt={dt}")

    with ThreadPoolExecutor(DAYS_AT_ONCE) as pool:
        list(pool.map(replace, days if found.limit(1).count() else []))
    return found.select("value", "received", "stored")
