"""Merging batches of additive totals into a stored, day-partitioned table.

Each stored row carries ``applied_batch``, the last batch id folded into its
day. Merging batch ``b`` touches only the days present in the batch: days
already at ``b`` or later are skipped, the others get old + new totals and
are rewritten with dynamic partition overwrite. A batch merged twice, for
example when a stream replays it after a failure, therefore changes
nothing, and untouched days are never rewritten.

The merged rows of batch ``b`` are stored in ``<table>-merge-b<b>`` before
any partition is replaced, and the folder is removed once they are in. A
merge cut off while replacing partitions is finished from that folder when
the batch is replayed; that folder, made by the interrupted run, is left in
place. Rows and folders also carry the stream's id, since a stream with a new
checkpoint counts its batches from 0 again. One stream at a time may merge
into a table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

LISTING = "spark.sql.sources.parallelPartitionDiscovery.threshold"
FOLDERS_LISTED_AT_ONCE = 256  # up to so many day folders are listed sooner than a Spark job starts


@contextmanager
def _listing_directly(spark: SparkSession) -> Iterator[None]:
    """List the folders of a table of few days without a job of its own."""
    before = spark.conf.get(LISTING)
    spark.conf.set(LISTING, str(max(int(before), FOLDERS_LISTED_AT_ONCE)))
    try:
        yield
    finally:
        spark.conf.set(LISTING, before)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def merge_totals(
    spark: SparkSession,
    table: str,
    batch: DataFrame,
    batch_id: int,
    keys: Sequence[str],
    measures: Sequence[str],
    day_col: str = "dt",
    stream: str = "",
) -> None:
    """Add ``batch`` (already aggregated by ``keys``) into the table at ``table``.

    ``stream`` tells streams apart whose batch ids may be the same.

    ``keys`` must include ``day_col``, the partition column.
    """
    if day_col not in keys:
        raise ValueError(f"keys must include the partition column {day_col!r}")
    schema = stored_schema(batch, keys, measures)
    # The merged rows replace the partitions they were read from, so they
    # are first stored whole in a folder named for the batch. A merge that
    # stopped while replacing partitions is finished from that folder when
    # the batch is replayed, without reading the half-replaced table.
    staging = f"{table.rstrip('/')}-merge-{stream}b{batch_id:09d}"
    made_here = not path_exists(spark, f"{staging}/_SUCCESS")
    if made_here:
        batch = batch.persist()
        try:
            merged = _merged(spark, table, batch, batch_id, keys, measures, day_col, schema, stream)
            if merged is None:
                return
            merged.write.mode("overwrite").parquet(staging)
        finally:
            batch.unpersist()
    (
        spark.read.schema(schema)
        .parquet(staging)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_col)
        .parquet(table)
    )
    # A folder left by an interrupted earlier run is kept for inspection.
    if made_here:
        remove_folder(spark, staging)


def _merged(
    spark: SparkSession,
    table: str,
    batch: DataFrame,
    batch_id: int,
    keys: Sequence[str],
    measures: Sequence[str],
    day_col: str,
    schema: StructType,
    stream: str = "",
) -> DataFrame | None:
    """Stored totals of the batch's days plus the batch; None for an empty batch."""
    # The days of one batch are few; they select the partitions to read.
    days = [r[0] for r in batch.select(day_col).distinct().collect()]
    if not days:
        return None
    rows = batch.where(F.col(day_col).isin(days)).select(*keys, *measures, F.lit(False).alias("_done"))
    if path_exists(spark, table):
        with _listing_directly(spark):
            stored = spark.read.schema(schema).parquet(table).where(F.col(day_col).isin(days))
        # Days that already absorbed this batch (or a later one) are skipped.
        done = F.coalesce((F.col("applied_batch") >= batch_id) & (F.col("applied_stream") == stream), F.lit(False))
        rows = rows.unionByName(stored.select(*keys, *measures, done.alias("_done")))
    # Each day is gathered once, for the check, the sums and its file alike.
    rows = rows.repartition(spark.sparkContext.defaultParallelism, day_col)
    rows = rows.withColumn("_done", F.max("_done").over(Window.partitionBy(day_col))).where(~F.col("_done"))
    # Sums keep the batch's types, so every merge writes the same schema.
    totals = [F.sum(m).cast(schema[m].dataType).alias(m) for m in measures]
    merged = rows.groupBy(*keys).agg(*totals).withColumn("applied_batch", F.lit(batch_id).cast("bigint")).withColumn("applied_stream", F.lit(stream))
    return merged.select(*schema.fieldNames())


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller created in this run."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def stored_schema(batch: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> StructType:
    """Schema of the stored table: keys and measures as in ``batch``, plus the last batch and its stream."""
    fields = [batch.schema[c] for c in (*keys, *measures)]
    return StructType([*fields, StructField("applied_batch", LongType()), StructField("applied_stream", StringType())])


def read_totals(spark: SparkSession, table: str, ddl: str) -> DataFrame:
    """The stored totals with the given column types (partition values stay text)."""
    schema = StructType.fromDDL(f"{ddl}, applied_batch bigint")
    return spark.read.schema(schema).parquet(table).select(*[f.name for f in schema.fields if f.name != "applied_batch"])
