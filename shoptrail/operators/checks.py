"""Data checks that fail a job instead of letting bad input skew a result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DataCheckError(ValueError):
    """Input data breaks an assumption that a result depends on."""


_passed: set[tuple] = set()


def _file_states(df: DataFrame) -> tuple:
    """Path, length and modification time of every file that ``df`` reads."""
    sc = df.sparkSession.sparkContext
    states = []
    for uri in sorted(df.inputFiles()):
        path = sc._jvm.org.apache.hadoop.fs.Path(sc._jvm.java.net.URI(uri))
        status = path.getFileSystem(sc._jsc.hadoopConfiguration()).getFileStatus(path)
        states.append((uri, status.getLen(), status.getModificationTime()))
    return tuple(states)


def plan_key(df: DataFrame, *extra) -> tuple | None:
    """A key identifying what ``df`` computes, for remembering checks it passed.

    Two frames with the same key read the same files, unchanged since,
    through the same plan.
    """
    try:
        return (df.semanticHash(), _file_states(df), *extra)
    except Exception:
        return None


def require_unique(df: DataFrame, keys: Sequence[str], what: str) -> None:
    """Raise ``DataCheckError`` if any key value occurs twice.

    Runs one aggregation; only the first offending key reaches the driver.
    A frame that passed once in this session is not checked again.
    """
    key = plan_key(df, tuple(keys))
    if key is not None and key in _passed:
        return
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DataCheckError(f"{what} repeats the value {tuple(dup[0][k] for k in keys)}")
    if key is not None:
        _passed.add(key)


def measure(df: DataFrame) -> tuple[int, int]:
    """Row count and an upper estimate of the in-memory bytes of ``df``.

    Fixed-width columns count 8 bytes and strings their UTF-8 length plus 8,
    so the estimate bounds what a broadcast of ``df`` would ship.
    """
    parts = []
    for f in df.schema.fields:
        if f.dataType.typeName() in ("string", "binary"):
            parts.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)) + 8)
        else:
            parts.append(F.lit(8))
    width = parts[0]
    for p in parts[1:]:
        width = width + p
    row = df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(width), F.lit(0)).alias("bytes")).first()
    return int(row["rows"]), int(row["bytes"])


# Largest dimension, in estimated bytes, that is shipped to every executor.
DEFAULT_MAX_BROADCAST_BYTES = 512 * 1024 * 1024


_sizes: dict[tuple, int] = {}


def broadcast_if_bounded(df: DataFrame, max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast join for ``df`` only when its measured size is small.

    Beyond the bound the frame is returned unhinted and Spark plans a
    shuffle join, which scales with the data instead of failing. The size
    of a frame over stored files is measured once per session.
    """
    key = plan_key(df)
    reads_files = key is not None and bool(key[1])
    size = _sizes.get(key) if reads_files else None
    if size is None:
        _, size = measure(df)
        if reads_files:
            _sizes[key] = size
    return F.broadcast(df) if size <= max_bytes else df
