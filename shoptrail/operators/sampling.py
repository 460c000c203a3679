"""A seeded synthetic purchase table drawn from the catalogue and the blocks.

Each row ``id`` of ``spark.range(n)`` draws, from independent 64-bit hashes
of ``(seed, id, purpose)``: a catalogue row (repeated rows count twice), an
instant in ``[end - days, end)`` at whole seconds, a block with prefix 30
or shorter, and a host in it other than its network and broadcast address.
Draws depend only on ``seed`` and ``id``, so the result is the same for any
partitioning. Dimensions are numbered once by a total order and joined on
the drawn number; both are measured before they are broadcast.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.address import block_size, network_prefix, network_start, number_to_ip
from shoptrail.functions.lines import price_text
from shoptrail.operators.checks import broadcast_if_bounded
from shoptrail.plans.workspace import shared_root

DEFAULT_END = _dt.datetime(2018, 10, 27, 0, 0, 0, tzinfo=_dt.timezone(_dt.timedelta(hours=3)))


def _draw(seed: int, purpose: int, modulus: Column) -> Column:
    """Uniform integer in ``[0, modulus)`` from a hash of (seed, id, purpose)."""
    h = F.xxhash64(F.lit(seed), F.col("id"), F.lit(purpose))
    return F.pmod(h, modulus.cast("bigint"))


def _numbered(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """``df`` with ``name`` = 0, 1, 2, ... in the total order ``order``.

    A distributed sort range-partitions the rows; each sorted partition is
    numbered on its own, and its offset is the running sum of the row
    counts of the partitions before it, taken over one row per partition.
    No task holds more than one sorted partition. The sorted frame is
    checkpointed so that both uses see the same partitions.
    """
    # Checkpoints go to the session's shared folder (set up locally if missing).
    shared_root(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    local = Window.partitionBy("_part").orderBy(*order)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ordered.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        .select("_part", "_offset")
    )
    # One row per partition of the sort: small whatever the data size.
    numbered = ordered.withColumn("_local", F.row_number().over(local) - 1).join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, F.col("_offset") + F.col("_local")).drop("_part", "_offset", "_local")


def _local_text(local_seconds: Column) -> Column:
    day = F.date_from_unix_date(F.floor(local_seconds / 86400).cast("int"))
    sod = F.pmod(local_seconds, F.lit(86400))
    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(
        F.date_format(day, "yyyy-MM-dd"),
        F.lit(" "),
        two(F.floor(sod / 3600)),
        F.lit(":"),
        two(F.floor(F.pmod(sod, F.lit(3600)) / 60)),
        F.lit(":"),
        two(F.pmod(sod, F.lit(60))),
    )


def sample_purchases(
    spark: SparkSession,
    products: DataFrame,
    blocks: DataFrame,
    n: int = 1_000_000,
    end: _dt.datetime = DEFAULT_END,
    days: int = 7,
    seed: int = 42,
    num_partitions: int | None = None,
) -> DataFrame:
    """``n`` purchases as the event producer would emit them, reproducibly."""
    offset = end.utcoffset() or _dt.timedelta(0)
    off_min = int(offset.total_seconds() // 60)
    sign = "+" if off_min >= 0 else "-"
    off_text = f"{sign}{abs(off_min) // 60:02d}{abs(off_min) % 60:02d}"
    end_s = int(end.timestamp())
    span = days * 86400

    prods = _numbered(products.select("product_name", "category", "price"), ["product_name", "category", "price"], "_p")
    usable = blocks.select("network").where(network_prefix("network") <= 30)
    blks = _numbered(
        usable.select("network", network_start("network").alias("_start"), block_size(network_prefix("network")).alias("_size")),
        ["network"],
        "_b",
    )
    n_prod = prods.select(F.count(F.lit(1))).scalar()
    n_blk = blks.select(F.count(F.lit(1))).scalar()

    ids = spark.range(0, n, 1, num_partitions) if num_partitions else spark.range(0, n)
    draws = ids.select(
        "id",
        _draw(seed, 1, n_prod).alias("_p"),
        (F.lit(end_s - span) + _draw(seed, 2, F.lit(span))).alias("_t"),
        _draw(seed, 3, n_blk).alias("_b"),
        F.xxhash64(F.lit(seed), F.col("id"), F.lit(4)).alias("_h"),
    )
    joined = draws.join(broadcast_if_bounded(prods), "_p").join(broadcast_if_bounded(blks), "_b")
    host = F.col("_start") + 1 + F.pmod(F.col("_h"), F.col("_size") - 2)
    out = joined.select(
        "id",
        "product_name",
        F.col("price").cast("decimal(18,2)").alias("price"),
        F.concat(_local_text(F.col("_t") + off_min * 60), F.lit(off_text)).alias("purchase_dt"),
        "category",
        number_to_ip(host).alias("ip_address"),
        price_text(F.col("price")).alias("_price_text"),
    )
    line = F.concat_ws(",", "product_name", "_price_text", "purchase_dt", "category", "ip_address")
    return out.select("product_name", "price", "purchase_dt", "category", "ip_address", line.alias("line"))
