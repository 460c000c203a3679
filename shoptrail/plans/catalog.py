"""Jobs on the catalog purchase table: register landed days, load a day, summarise."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.sources.tables import add_partitions, create_database, create_purchase_table, load_partition


def register_purchase_table(
    spark: SparkSession,
    database: str,
    table: str,
    location: str,
    days: Mapping[str, str],
    database_location: str | None = None,
) -> DataFrame:
    """Create the database and external purchase table if absent and attach
    each ``dt -> folder`` in place. Returns the table."""
    create_database(spark, database, database_location)
    full = f"{database}.{table}"
    create_purchase_table(spark, full, location)
    add_partitions(spark, full, days)
    return spark.table(full)


def append_day(spark: SparkSession, table: str, folder: str, dt: str) -> DataFrame:
    """Append the lines under ``folder`` to day ``dt`` of ``table``; returns the table."""
    load_partition(spark, table, folder, dt)
    return spark.table(table)


def day_summary(purchases: DataFrame) -> DataFrame:
    """Rows and float spend per stored day."""
    return purchases.groupBy("dt").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("price").cast("double")).alias("spend")
    )


def day_price_counts(purchases: DataFrame) -> DataFrame:
    """Rows and rows with a price per stored day."""
    return purchases.groupBy("dt").agg(F.count(F.lit(1)).alias("rows"), F.count("price").alias("priced"))
