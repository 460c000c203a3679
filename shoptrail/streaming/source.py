"""The purchase line stream.

Collectors deliver spool files of lines. A stream is read from a folder of
such files, oldest first, a bounded number of files per micro-batch; every
later step only needs a streaming DataFrame with a ``value`` column, so any
other source (Kafka, sockets) can be plugged in instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_SCHEMA = "value string, file_name string, arrival_ts timestamp"
SPLIT_BYTES = 256 * 1024


@contextmanager
def spark_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Change Spark settings of a session for a while."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def sharing_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Let all cores share even small spool files while streams run.

    Lines cost far more to parse than files to open. Spark asks the session that
    defined the stream for this whenever it plans a batch, not only at the start.
    """
    return spark_settings(spark, {"spark.sql.files.openCostInBytes": str(SPLIT_BYTES)})


def read_line_stream(
    spark: SparkSession, path: str, max_files: int | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Stream the lines stored under ``path``.

    ``fmt='parquet'`` reads ``value, file_name, arrival_ts`` records;
    ``fmt='text'`` reads raw text lines and stamps them with the time their
    micro-batch ran.
    """
    reader = spark.readStream.option("latestFirst", "false")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fmt == "text":
        lines = reader.option("lineSep", "\n").text(path)
        return lines.select("value", F.input_file_name().alias("file_name"), F.current_timestamp().alias("arrival_ts"))
    return reader.schema(LINE_SCHEMA).parquet(path)
