"""Streaming jobs: ingest by day, enrichment, running reports and merges.

Every job keeps a checkpoint, so a stopped job restarts where it left off
without losing or repeating a line. Sinks are either exactly-once file
sinks or ``foreachBatch`` writers that are idempotent per batch id: a batch
replayed after a failure rewrites exactly its own output. Results that are
a running aggregate are kept as snapshots of the complete state.
"""

from __future__ import annotations

import os
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.lines import line_field, parse_price
from shoptrail.functions.times import written_instant
from shoptrail.operators import quality
from shoptrail.operators.geo import enrich_country, with_known_country
from shoptrail.operators.ranges import RangeIndex
from shoptrail.operators.topn import top_k
from shoptrail.sources.landing import tag_event_day
from shoptrail.sources.lines import parse_purchases
from shoptrail.streaming.merge import path_exists
from shoptrail.streaming.source import spark_settings


def run_writer(writer, available_now: bool = True) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_with(writer, spark: SparkSession, settings: dict[str, str], available_now: bool = True) -> StreamingQuery:
    """Start a query with Spark settings of its own; the session's are put back."""
    with spark_settings(spark, settings):
        return run_writer(writer, available_now)


def few_partitions(spark: SparkSession) -> dict[str, str]:
    """Settings for a stream whose batches shrink to few rows: no more partitions than there are cores."""
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return {"spark.sql.shuffle.partitions": str(partitions)}


def wait(query: StreamingQuery) -> None:
    """Block until an ``availableNow`` query has drained its input; re-raise its error."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """Id of the stream that owns a checkpoint, the same after every restart."""
    return spark.read.schema("id string").json(f"{checkpoint.rstrip('/')}/metadata").first()["id"]


# Landing -----------------------------------------------------------------------


def ingest(lines: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Store every line unchanged under the folder of its event day.

    There is no watermark: a line 40 days late still lands in its own day,
    and lines without a readable day go to ``dt=unknown``. The file sink commits
    each micro-batch exactly once. Each one adds files of its own, which
    ``compact_days`` then joins. The sink counts the batches of one stream, so
    ``path`` belongs to one ``checkpoint``; a new one needs a new path.
    """
    if path_exists(lines.sparkSession, f"{path}/_spark_metadata") and not path_exists(lines.sparkSession, f"{checkpoint}/metadata"):
        raise ValueError(f"{path} holds the lines of another stream; go on with its checkpoint or choose a new path")
    tagged = tag_event_day(lines.select("value"))
    writer = tagged.writeStream.format("text").option("lineSep", "\n").option("path", path).partitionBy("dt")
    return run_writer(writer.option("checkpointLocation", checkpoint), available_now)


def enrich_stream(
    lines: DataFrame, index: RangeIndex, path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append every line with its buyer country to a Parquet file sink.

    The range index is static and broadcast to the stream-static join; the
    file sink commits each batch exactly once.
    """
    with_ip = lines.select("value", "arrival_ts", line_field("value", 5).alias("ip_address"))
    enriched = enrich_country(with_ip, index).select("value", "arrival_ts", "country")
    writer = enriched.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return run_writer(writer, available_now)


# Running aggregates ------------------------------------------------------------


def snapshot(aggregated: DataFrame, path: str, checkpoint: str, post=None, available_now: bool = True) -> StreamingQuery:
    """Keep the complete current result of a streaming aggregation at ``path``.

    Each batch overwrites the snapshot with the full state, so a replayed
    batch writes the same rows again.
    """

    def save(batch: DataFrame, batch_id: int) -> None:
        out = post(batch) if post else batch
        out.write.mode("overwrite").parquet(path)

    writer = aggregated.writeStream.outputMode("complete").foreachBatch(save).option("checkpointLocation", checkpoint)
    return run_writer(writer, available_now)


def category_field(lines: DataFrame) -> DataFrame:
    """Field 4 of each line, untrimmed; NULL for lines with fewer fields."""
    return lines.select(line_field("value", 4).alias("category"))


def running_category_counts(lines: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    counts = category_field(lines).groupBy("category").agg(F.count(F.lit(1)).alias("c"))
    return snapshot(counts, path, checkpoint, available_now=available_now)


def running_top_categories(
    lines: DataFrame, path: str, checkpoint: str, k: int = 10, available_now: bool = True
) -> StreamingQuery:
    counts = category_field(lines).groupBy("category").agg(F.count(F.lit(1)).alias("c"))
    return snapshot(counts, path, checkpoint, post=lambda b: top_k(b, "c", ["category"], k), available_now=available_now)


def running_country_spend(
    lines: DataFrame, index: RangeIndex, path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Purchases and decimal spend per resolved country, kept current."""
    parsed = parse_purchases(lines)
    sums = (
        with_known_country(parsed, index)
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("price").alias("total_sum"))
    )
    return snapshot(sums, path, checkpoint, available_now=available_now)


def running_quality_counts(
    lines: DataFrame, categories: DataFrame, path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    summary = quality.quality_summary(quality.validate_lines(lines, categories))
    return snapshot(summary, path, checkpoint, available_now=available_now)


def windowed_category_counts(
    lines: DataFrame,
    path: str,
    checkpoint: str,
    window: str = "1 hour",
    watermark: str = "2 days",
    available_now: bool = True,
) -> StreamingQuery:
    """Event-time category counts per window, emitted once a window closes.

    The event time is the written purchase instant; lines whose time cannot
    be read have no window. Lines later than ``watermark`` behind the
    latest event seen are dropped by design, and a window is written once,
    when the watermark passes its end (append mode, file sink).
    """
    events = lines.select(
        written_instant(line_field("value", 3)).alias("event_ts"), line_field("value", 4).alias("category")
    ).where(F.col("event_ts").isNotNull())
    counts = (
        events.withWatermark("event_ts", watermark)
        .groupBy(F.window("event_ts", window), "category")
        .agg(F.count(F.lit(1)).alias("c"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "category", "c")
    )
    writer = (
        counts.writeStream.outputMode("append").format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    )
    return run_writer(writer, available_now)


# Routing ---------------------------------------------------------------------------


def split_by_rules(
    lines: DataFrame, categories: DataFrame, path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Send valid lines unchanged to ``path/clean`` and the rest, with the
    names of the rules they fail, to ``path/quarantine``.

    Each batch writes into folders named by its batch id, replacing them if
    the batch is replayed, so every line lands in exactly one sink once.
    """
    flagged = quality.validate_lines(lines, categories, keep=("value", "arrival_ts"))

    def route(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            name = f"batch={batch_id:09d}"
            batch.where(F.col("valid")).select("value").write.mode("overwrite").option("lineSep", "\n").text(
                os.path.join(path, "clean", name)
            )
            batch.where(~F.col("valid")).select(
                "value", "arrival_ts", quality.failed_rules(batch).alias("failed_rules")
            ).write.mode("overwrite").parquet(os.path.join(path, "quarantine", name))
        finally:
            batch.unpersist()

    writer = flagged.writeStream.foreachBatch(route).option("checkpointLocation", checkpoint)
    return run_writer(writer, available_now)


def sink_counts(spark: SparkSession, path: str) -> DataFrame:
    """Lines in the clean and the quarantine sink of ``split_by_rules``."""
    clean = spark.read.option("lineSep", "\n").text(os.path.join(path, "clean")).select(F.lit("clean").alias("sink"))
    quarantined = spark.read.parquet(os.path.join(path, "quarantine")).select(F.lit("quarantine").alias("sink"))
    return clean.unionByName(quarantined).groupBy("sink").agg(F.count(F.lit(1)).alias("lines"))


# Stored merges ----------------------------------------------------------------------


def _event_day(lines: DataFrame) -> DataFrame:
    return tag_event_day(lines.select("value"))


def incremental_category_counts(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge each batch's counts per (event day, category) into ``table``."""
    from shoptrail.streaming.merge import merge_totals

    owner = cache(lambda: stream_id(lines.sparkSession, checkpoint))  # written when the stream starts
    read = _event_day(lines).select("dt", line_field("value", 4).alias("category"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("dt", "category").agg(F.count(F.lit(1)).alias("c"))
        merge_totals(batch.sparkSession, table, counts, batch_id, ["dt", "category"], ["c"], stream=owner())

    writer = read.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return start_with(writer, lines.sparkSession, few_partitions(lines.sparkSession), available_now)


def backfill_daily_totals(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep lines and decimal spend per event day current, rewriting only
    the days each batch brings lines for."""
    from shoptrail.streaming.merge import merge_totals

    owner = cache(lambda: stream_id(lines.sparkSession, checkpoint))  # written when the stream starts
    read = _event_day(lines).select("dt", parse_price(line_field("value", 2)).alias("price"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        totals = batch.groupBy("dt").agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("total_sum"))
        merge_totals(batch.sparkSession, table, totals, batch_id, ["dt"], ["lines", "total_sum"], stream=owner())

    writer = read.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return start_with(writer, lines.sparkSession, few_partitions(lines.sparkSession), available_now)
