"""Reproducible shuffle of a corpus into equal shards.

Every row gets a global row number, and a keyed Feistel permutation of those
numbers gives its place in the shuffled corpus. Shard and slot follow from the
place by division, so a row's location can be computed from its number alone
and no global sort by a random key is needed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Rows are numbered within hash buckets; one count per bucket is summed in one task.
NUMBERING_BUCKETS = 4096
ROUNDS = 4
UNORDERED = ("map", "variant")


def number_rows(df: DataFrame, keys: Sequence[str], out: str = "row_number") -> DataFrame:
    """Add a gapless global row number from 0 that depends only on the rows.

    Rows are dealt to buckets by a hash of ``keys`` and numbered inside each by
    ``keys`` and then by every other column that can be ordered; a bucket's
    first number is the count of rows in the buckets before it. Rows that agree
    in all columns are interchangeable. Null keys hash like any value.
    """
    bucket, first, place = "__bucket", "__first", "__place"
    dealt = df.withColumn(bucket, F.pmod(F.xxhash64(*[F.col(f"`{k}`") for k in keys]), F.lit(NUMBERING_BUCKETS)))
    counts = dealt.groupBy(bucket).agg(F.count(F.lit(1)).alias("n"))
    upto = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = counts.select(bucket, (F.sum("n").over(upto) - F.col("n")).alias(first))
    rest = [f.name for f in df.schema.fields if f.name not in keys and f.dataType.typeName() not in UNORDERED]
    order = Window.partitionBy(bucket).orderBy(*[F.col(f"`{c}`") for c in [*keys, *rest]])
    return (
        dealt.withColumn(place, F.row_number().over(order) - 1)
        .join(F.broadcast(starts), bucket)  # at most NUMBERING_BUCKETS rows
        .withColumn(out, F.col(first) + F.col(place))
        .drop(bucket, first, place)
    )


def _sides(rows: int) -> tuple[int, int]:
    """Sizes of the two halves whose product is the smallest near-square domain over ``rows``."""
    a = max(1, math.isqrt(max(rows, 1) - 1) + 1)
    return a, max(1, -(-rows // a))


def _step(number: Column, rows: int, seed: int) -> Column:
    """One pass through the network, a permutation of ``[0, a * b)``."""
    a, b = _sides(rows)

    def mix(half: Column, i: Column) -> Column:
        left = F.pmod(half["l"] + F.pmod(F.xxhash64(F.lit(seed), i, half["r"]), F.lit(a)), F.lit(a))
        right = F.pmod(half["r"] + F.pmod(F.xxhash64(F.lit(~seed), i, left), F.lit(b)), F.lit(b))
        return F.struct(left.alias("l"), right.alias("r"))

    halves = F.struct(F.pmod(number, F.lit(a)).alias("l"), F.call_function("div", number, F.lit(a)).alias("r"))
    return F.aggregate(F.array(*[F.lit(i) for i in range(ROUNDS)]), halves, mix, lambda h: h["r"] * a + h["l"])


def longest_walk(spark: SparkSession, rows: int, seed: int) -> int:
    """Most extra passes that any number needs to come back below ``rows``.

    Only the domain's numbers at or above ``rows`` can prolong a walk, and
    there are fewer of them than the square root of ``rows``; walking them
    gives the exact bound.
    """
    a, b = _sides(rows)
    outside, walks = spark.range(rows, a * b if rows else 0).select(F.col("id").alias("n")), 0
    while not outside.isEmpty():
        outside = outside.select(_step(F.col("n"), rows, seed).alias("n")).where(F.col("n") >= rows)
        walks += 1
    return walks


def permuted(number: Column, rows: int, seed: int, walks: int) -> Column:
    """Place of ``number`` under the keyed permutation of ``[0, rows)``.

    Values that leave the range are passed through the network again, at most
    ``walks`` times (see ``longest_walk``).
    """

    def walk(x: Column, i: Column) -> Column:
        return F.when((i == 0) | (x >= rows), _step(x, rows, seed)).otherwise(x)

    return F.aggregate(F.array(*[F.lit(i) for i in range(walks + 1)]), number.cast("long"), walk)


def deal_to_shards(df: DataFrame, shards: int, keys: Sequence[str], seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's position in a seeded shuffle.

    Shard sizes differ by at most one row, and the slots of a shard run from 0
    without gaps. The result depends on the rows, ``keys``, ``shards`` and
    ``seed`` only, not on how the table is partitioned. An empty table gives an
    empty result; repeated rows get places of their own.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    spark, place = df.sparkSession, "__number"
    rows = df.count()
    numbered = number_rows(df, keys, place)
    walks = longest_walk(spark, rows, seed)
    return (
        numbered.withColumn(place, permuted(F.col(place), rows, seed, walks))
        .withColumn("shard", F.pmod(F.col(place), F.lit(shards)).cast("int"))
        .withColumn("slot", F.call_function("div", F.col(place), F.lit(shards)))
        .drop(place)
    )
