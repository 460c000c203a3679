"""Lines that the sender repeated, dropped from the stream.

Each micro-batch adds one row per distinct line and UTC arrival day to a stored
table: when the line first and last came that day, how often, and whether its first
arrival is passed on. The same table is the result, the count of dropped copies and
the memory of later batches, which read only the days that they can still repeat.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.streaming.jobs import run_writer
from shoptrail.streaming.merge import path_exists

SEEN = "value string, first_ts timestamp, last_ts timestamp, arrivals bigint, passed boolean, arrival_day date, batch bigint"


def settle(new: DataFrame, known: DataFrame, hours: int) -> DataFrame:
    """One row per line and arrival day of ``new``, with ``passed`` set where no copy came up to ``hours`` before.

    All but the first arrival of a day are copies of it, as a day is no longer than
    ``hours``. So only one row per day of a line is compared with the day before it,
    however often the line was sent.
    """
    rows = new.select("value", F.col("arrival_ts").alias("first_ts"), F.col("arrival_ts").alias("last_ts"), F.lit(True).alias("new"))
    rows = rows.withColumn("arrival_day", F.date_from_unix_date(F.floor(F.unix_seconds("first_ts") / 86400).cast("int")))
    rows = rows.unionByName(known.select("value", "first_ts", "last_ts", F.lit(False).alias("new"), "arrival_day"))
    days = rows.groupBy("value", "arrival_day").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.count_if("new").alias("arrivals"), F.min("new").alias("first_day")
    )
    before = F.lag("last_ts").over(Window.partitionBy("value").orderBy("arrival_day"))
    silent = F.unix_micros("first_ts") - F.unix_micros(before) > hours * 3_600_000_000
    passed = F.col("first_day") & F.coalesce(silent, F.lit(True))
    return days.withColumn("passed", passed).where("arrivals > 0").drop("first_day")


def _known(spark: SparkSession, path: str, new: DataFrame, batch_id: int, hours: int) -> DataFrame:
    """Stored rows of earlier batches that lines of ``new`` can repeat; only their days are listed and read."""
    micros = new.agg(F.min(F.unix_micros("arrival_ts")), F.max(F.unix_micros("arrival_ts"))).first()
    if micros[0] is None:
        return spark.createDataFrame([], SEEN)
    first, last = micros[0] // 86_400_000_000 - -(-hours // 24), micros[1] // 86_400_000_000
    days = [dt.date(1970, 1, 1) + dt.timedelta(days=day) for day in range(first, last + 1)]
    folders = [f for f in (f"{path}/arrival_day={day}" for day in days) if path_exists(spark, f)]
    if not folders:
        return spark.createDataFrame([], SEEN)
    return spark.read.schema(SEEN).option("basePath", path).parquet(*folders).where(F.col("batch") < batch_id)


def drop_resent(lines: DataFrame, path: str, checkpoint: str, hours: int = 48, available_now: bool = True) -> StreamingQuery:
    """Pass on each line unless an equal one, copies included, came up to ``hours`` earlier.

    Lines must come in the order of ``arrival_ts``. They are equal if every character is.
    A batch that is replayed after a failure replaces its own rows. ``path`` belongs to
    one ``checkpoint``, as batches are numbered by it; read it with ``passed_lines`` and
    ``dropped_copies``.
    """
    if hours < 24:
        raise ValueError("hours must be at least 24, as the copies of a day are counted together")
    spark, path = lines.sparkSession, path.rstrip("/")
    if path_exists(spark, path) and not path_exists(spark, f"{checkpoint}/metadata"):
        raise ValueError(f"{path} holds the lines of another stream; go on with its checkpoint or choose a new path")

    def save(batch: DataFrame, batch_id: int) -> None:
        known = _known(batch.sparkSession, path, batch, batch_id, hours)
        rows = settle(batch, known, hours).withColumn("batch", F.lit(batch_id).cast("long"))
        writer = rows.repartition("arrival_day", F.xxhash64("value") % 8).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("arrival_day", "batch").parquet(path)

    return run_writer(lines.writeStream.foreachBatch(save).option("checkpointLocation", checkpoint), available_now)


def passed_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines passed on, with their arrival."""
    return spark.read.schema(SEEN).parquet(path).where("passed").select("value", F.col("first_ts").alias("arrival_ts"))


def dropped_copies(spark: SparkSession, path: str) -> DataFrame:
    """Copies dropped per UTC arrival day; days without any have 0."""
    dropped = F.sum(F.col("arrivals") - F.col("passed").cast("int"))
    return spark.read.schema(SEEN).parquet(path).groupBy("arrival_day").agg(dropped.alias("dropped"))
