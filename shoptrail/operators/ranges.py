"""CIDR blocks as integer address ranges, and lookups of addresses in them.

Spark has no range-join operator: ``ip BETWEEN start AND end`` alone plans a
Cartesian product or a nested-loop join. Addresses and ranges are therefore
cut into buckets of ``2**(32 - bucket_bits)`` addresses. Each range is
exploded over the buckets it touches, which adds at most ``2**bucket_bits``
rows in total for disjoint ranges, and a fact row joins on its one bucket as
an equi-join key with ``BETWEEN`` as the residual. A fact therefore matches
at most one range and is never duplicated.

The bucketed dimension is measured and checked for overlaps in a single
aggregation before it is used. It is broadcast when its measured size is
under a bound; otherwise the join stays a shuffle join on the bucket, and
adaptive execution splits a skewed bucket.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.address import ip_to_number, parse_network, shift_left, shift_right
from shoptrail.operators.checks import (
    DEFAULT_MAX_BROADCAST_BYTES,
    DataCheckError,
    broadcast_if_bounded,
    plan_key,
    require_unique,
)

DEFAULT_BUCKET_BITS = 16

_check_memo: dict[tuple, tuple[int, int, int]] = {}

# The cached dimension of each plan and the state of the files it was read from.
_cached: dict[tuple, tuple[tuple, DataFrame]] = {}


def _share(table: DataFrame, key: tuple | None) -> DataFrame:
    """Cache ``table`` for all jobs of the session that use the same plan.

    Spark finds a cached table by plan and path alone, so one whose files
    have changed since is released first. ``key`` is the source's ``plan_key``.
    """
    if key is not None:
        plan = (table.sparkSession.sparkContext.applicationId, key[0], *key[2:])
        files, old = _cached.get(plan, (key[1], table))
        if files != key[1]:
            old.unpersist()
        _cached[plan] = (key[1], table)
    return table.cache()


def block_ranges(
    blocks: DataFrame,
    id_col: str = "country_id",
    keep_null_ids: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Turn ``network`` texts into inclusive ``ip_start``/``ip_end`` numbers.

    Host bits written into a network are cleared (``10.1.2.3/24`` is
    ``10.1.2.0/24``). Blocks whose id is NULL are skipped unless
    ``keep_null_ids``; texts that are not ``a.b.c.d/p`` are skipped.
    """
    src = blocks.select("network", F.col(id_col).cast("bigint").alias("country_id"), *keep)
    out = parsed_networks(src, ["country_id", *keep]).drop("prefix")
    if not keep_null_ids:
        out = out.where(F.col("country_id").isNotNull())
    return out


def country_ranges(
    ranges: DataFrame, locations: DataFrame, keep: Sequence[str] = (), check_ids: bool = True
) -> DataFrame:
    """Label ranges with ``country`` from ``(country_id, country, ...)`` locations.

    The location dimension must have unique ids (checked unless
    ``check_ids`` is False because the caller already did); an id with no
    row gives a NULL country and the range is kept. ``keep`` names location
    columns to carry along (for example ``continent_name``).
    """
    if check_ids:
        require_unique(locations, ["country_id"], "locations.country_id")
    dim = locations.select("country_id", "country", *keep)
    return ranges.join(broadcast_if_bounded(dim), "country_id", "left")


def bucketed(ranges: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Explode each range over the address buckets it touches."""
    shift = 32 - bucket_bits
    return ranges.withColumn(
        "bucket",
        F.explode(F.sequence(F.shiftright("ip_start", shift), F.shiftright("ip_end", shift))),
    )


def _check(table: DataFrame, key: tuple | None) -> tuple[int, int, int]:
    """Rows, overlapping neighbours and estimated bytes of a bucketed table.

    Within a bucket, ranges sorted by start overlap somewhere exactly when
    some range starts at or before the end of the one sorted before it, so
    one window per bucket finds any overlap. Buckets hold at most
    ``2**(32-bucket_bits)`` disjoint ranges, so no window partition grows
    with the data.
    """
    if key is not None and key in _check_memo:
        return _check_memo[key]
    w = Window.partitionBy("bucket").orderBy("ip_start", "ip_end")
    width = F.lit(40)
    for f in table.schema.fields:
        if f.dataType.typeName() == "string":
            width = width + F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)) + 8
        elif f.name not in ("bucket", "ip_start", "ip_end"):
            width = width + 8
    row = (
        table.withColumn("_prev_end", F.lag("ip_end").over(w))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("ip_start") <= F.col("_prev_end")).alias("overlaps"),
            F.coalesce(F.sum(width), F.lit(0)).alias("bytes"),
        )
        .first()
    )
    result = (int(row["rows"]), int(row["overlaps"]), int(row["bytes"]))
    if key is not None:
        _check_memo[key] = result
    return result


@dataclass(frozen=True)
class RangeIndex:
    """A checked, bucketed range dimension ready to be joined with facts."""

    table: DataFrame
    bucket_bits: int
    rows: int
    size_bytes: int
    broadcast: bool
    payload: tuple[str, ...]

    @property
    def shift(self) -> int:
        return 32 - self.bucket_bits

    def where(self, condition: Column) -> RangeIndex:
        """The same index restricted to ranges meeting ``condition``."""
        return RangeIndex(
            self.table.where(condition), self.bucket_bits, self.rows, self.size_bytes, self.broadcast, self.payload
        )


def build_range_index(
    ranges: DataFrame,
    payload: Sequence[str],
    bucket_bits: int = DEFAULT_BUCKET_BITS,
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> RangeIndex:
    """Bucket ``ranges``, check that they are disjoint and size them.

    Raises ``DataCheckError`` when two ranges share an address, since such
    an address would have no single answer.
    """
    if not 1 <= bucket_bits <= 31:
        raise ValueError("bucket_bits must be between 1 and 31")
    # Of the source, as a cached table no longer tells which files it was read from.
    key = plan_key(ranges, tuple(payload), bucket_bits)
    table = _share(bucketed(ranges.select("ip_start", "ip_end", *payload), bucket_bits), key)
    rows, overlaps, size = _check(table, key)
    if overlaps:
        raise DataCheckError(f"{overlaps} address ranges overlap their neighbour; an address would match two blocks")
    return RangeIndex(table, bucket_bits, rows, size, size <= max_broadcast_bytes, tuple(payload))


def lookup(
    facts: DataFrame,
    index: RangeIndex,
    ip_col: str = "ip_address",
    how: str = "left",
    number_col: str | None = None,
) -> DataFrame:
    """Add the payload of the range holding each row's address text.

    ``how='left'`` keeps every fact row, with NULL payload when the address
    is invalid or in no range; ``how='inner'`` keeps only matched rows. The
    address is parsed once: ``number_col``, when given, names the parsed
    number and is kept in the output.
    """
    num = number_col or "_ip_num"
    parsed = facts.withColumn(num, ip_to_number(ip_col))
    out = lookup_number(parsed, index, num, how)
    return out if number_col is not None else out.drop(num)


def lookup_number(facts: DataFrame, index: RangeIndex, number_col: str, how: str = "left") -> DataFrame:
    """Add the payload of the range holding the address number ``number_col``."""
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    # A generator output is opaque to the optimizer, so the not-null filters
    # inferred for an inner join do not copy the address parse below it.
    parsed = facts.withColumn(number_col, F.explode(F.array(F.col(number_col))))
    parsed = parsed.withColumn("_ip_bucket", F.shiftright(F.col(number_col), index.shift))
    dim = index.table.withColumnRenamed("bucket", "_r_bucket")
    dim = dim.withColumnRenamed("ip_start", "_r_start").withColumnRenamed("ip_end", "_r_end")
    if index.broadcast:
        dim = F.broadcast(dim)
    cond = (
        (parsed["_ip_bucket"] == dim["_r_bucket"])
        & (parsed[number_col] >= dim["_r_start"])
        & (parsed[number_col] <= dim["_r_end"])
    )
    return parsed.join(dim, cond, how).drop("_ip_bucket", "_r_bucket", "_r_start", "_r_end")


def overlapping_pairs(ranges: DataFrame) -> DataFrame:
    """Every unordered pair of CIDR blocks whose ranges share an address.

    Two CIDR blocks overlap only when one contains the other, and the
    container of a ``/p`` block at prefix ``q <= p`` has a start equal to the
    block's start with its low ``32-q`` bits cleared. Each block therefore
    looks up at most 33 candidate containers with an exact equi-join; no pair
    is formed that does not overlap. ``ranges`` needs ``network``,
    ``ip_start`` and ``prefix``.
    """
    blocks = ranges.select("network", "ip_start", "ip_end", "prefix")
    candidates = blocks.select(
        F.col("network").alias("inner_network"),
        F.col("ip_start").alias("inner_start"),
        F.col("ip_end").alias("inner_end"),
        F.col("prefix").alias("inner_prefix"),
        F.explode(F.sequence(F.lit(0), F.col("prefix"))).alias("q"),
    ).withColumn(
        "container_start",
        shift_left(shift_right(F.col("inner_start"), 32 - F.col("q")), 32 - F.col("q")),
    )
    containers = blocks.select(
        F.col("network").alias("outer_network"),
        F.col("ip_start").alias("outer_start"),
        F.col("ip_end").alias("outer_end"),
        F.col("prefix").alias("q"),
        F.col("ip_start").alias("container_start"),
    )
    pairs = candidates.join(containers, ["q", "container_start"]).where(
        (F.col("inner_network") != F.col("outer_network"))
        # Equal ranges written differently find each other twice; keep one.
        & ((F.col("q") < F.col("inner_prefix")) | (F.col("inner_network") > F.col("outer_network")))
    )
    a_first = (F.col("outer_start") < F.col("inner_start")) | (
        (F.col("outer_start") == F.col("inner_start")) & (F.col("outer_network") < F.col("inner_network"))
    )
    return pairs.select(
        F.when(a_first, F.col("outer_network")).otherwise(F.col("inner_network")).alias("network_a"),
        F.when(a_first, F.col("inner_network")).otherwise(F.col("outer_network")).alias("network_b"),
        F.col("inner_start").alias("overlap_start"),
        F.col("inner_end").alias("overlap_end"),
    )


def parsed_networks(blocks: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``network`` plus ``ip_start``, ``ip_end`` and ``prefix``; malformed texts dropped.

    The block dimension is parsed once per session and then served from the
    range index's cache, so the parse is left open to the optimizer here.
    """
    parsed = blocks.select("network", *keep, parse_network("network").alias("_net"))
    return parsed.where(F.col("_net").isNotNull()).select(
        "network",
        F.col("_net.ip_start").alias("ip_start"),
        F.col("_net.ip_end").alias("ip_end"),
        F.col("_net.prefix").alias("prefix"),
        *keep,
    )


def with_prefix(blocks: DataFrame) -> DataFrame:
    """Blocks with their range and prefix length, all rows kept."""
    return parsed_networks(blocks)


def coalesce_ranges(ranges: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Merge runs of touching ranges that share a ``country_id``.

    Ranges are disjoint, so a run covers a gap-free interval that no other
    range starts inside: the run of any range is the one opened by the
    greatest run start at or below it, whatever its country. A range opens
    a run unless the range just before it in address order ends one address
    earlier with the same country.

    Ranges are windowed per address bucket of their start (at most
    ``2**(32-bucket_bits)`` ranges each), which settles every range but a
    bucket's first. The first ranges are settled on one row per non-empty
    bucket, at most ``2**bucket_bits`` rows, against the last range of the
    bucket before; the same rows carry the greatest run start into later
    buckets. Runs are then summed with map-side combining. No task holds a
    country or a run, however many ranges they have.
    """
    shift = 32 - bucket_bits
    r = ranges.select("ip_start", "ip_end", "country_id").withColumn("_bucket", F.shiftright("ip_start", shift))
    w = Window.partitionBy("_bucket").orderBy("ip_start")
    touches = (F.lag("ip_end").over(w) + 1 == F.col("ip_start")) & F.col("country_id").eqNullSafe(
        F.lag("country_id").over(w)
    )
    is_first = F.row_number().over(w) == 1
    marked = r.withColumn("_opens", F.when(~is_first & ~F.coalesce(touches, F.lit(False)), F.col("ip_start")))
    marked = marked.withColumn("_local", F.max("_opens").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    per_bucket = marked.groupBy("_bucket").agg(
        F.min("ip_start").alias("_first_start"),
        F.min_by("country_id", "ip_start").alias("_first_id"),
        F.max("ip_end").alias("_last_end"),
        F.max_by("country_id", "ip_start").alias("_last_id"),
        F.max("_opens").alias("_last_open"),
    )
    order = Window.orderBy("_bucket")
    first_continues = (F.lag("_last_end").over(order) + 1 == F.col("_first_start")) & F.col("_first_id").eqNullSafe(
        F.lag("_last_id").over(order)
    )
    buckets = per_bucket.withColumn(
        "_first_open", F.when(~F.coalesce(first_continues, F.lit(False)), F.col("_first_start"))
    )
    buckets = buckets.withColumn(
        "_carry",
        F.max(F.greatest("_first_open", "_last_open")).over(order.rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_bucket", "_first_open", "_carry")
    # One row per non-empty bucket: bounded by 2**bucket_bits whatever the data.
    runs = marked.join(F.broadcast(buckets), "_bucket").withColumn(
        "_run", F.coalesce("_local", "_first_open", "_carry")
    )
    return runs.groupBy("_run").agg(
        F.min("ip_start").alias("ip_start"),
        F.max("ip_end").alias("ip_end"),
        F.first("country_id").alias("country_id"),
        F.count(F.lit(1)).alias("blocks"),
    ).select("ip_start", "ip_end", "country_id", "blocks")
