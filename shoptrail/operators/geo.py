"""Resolving buyer addresses to countries.

The country of an address comes from the block holding it: by default the
block's registered country id, looked up in the location dimension. A NULL
location name reads as ``''`` (still a country label); an id with no
location row gives NULL, as does an invalid address or one in no block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.ranges import (
    DEFAULT_BUCKET_BITS,
    RangeIndex,
    block_ranges,
    build_range_index,
    country_ranges,
    lookup,
)
from shoptrail.sources.geo import read_blocks, read_locations


def country_index(
    blocks: DataFrame,
    locations: DataFrame,
    id_col: str = "registered_country_geoname_id",
    location_columns: Sequence[str] = (),
    block_columns: Sequence[str] = (),
    keep_null_ids: bool = False,
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> RangeIndex:
    """Checked range index whose payload is ``country_id``, ``country`` and extras."""
    ranges = block_ranges(
        read_blocks(blocks, id_col, keep=tuple(block_columns)),
        keep_null_ids=keep_null_ids,
        keep=tuple(block_columns),
    )
    # read_locations has checked that location ids are unique.
    labelled = country_ranges(
        ranges, read_locations(locations, keep=tuple(location_columns)), keep=tuple(location_columns), check_ids=False
    )
    payload = ["country_id", "country", *location_columns, *block_columns]
    return build_range_index(labelled, payload, bucket_bits)


def enrich_country(
    purchases: DataFrame,
    index: RangeIndex,
    ip_col: str = "ip_address",
    number_col: str | None = None,
) -> DataFrame:
    """Every purchase row, unchanged, plus ``country`` (NULL when unresolved)."""
    payload_drop = [c for c in index.payload if c != "country"]
    return lookup(purchases, index, ip_col, "left", number_col).drop(*payload_drop)


def with_known_country(
    purchases: DataFrame,
    index: RangeIndex,
    ip_col: str = "ip_address",
    number_col: str | None = None,
) -> DataFrame:
    """Only rows whose address resolves to a non-NULL country, with the payload."""
    return lookup(purchases, index.where(F.col("country").isNotNull()), ip_col, "inner", number_col)
