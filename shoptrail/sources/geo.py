"""The country and CIDR block dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.checks import require_unique

BLOCK_ID_COLUMNS = ("registered_country_geoname_id", "geoname_id", "represented_country_geoname_id")


def read_locations(locations: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Country dimension as ``(country_id, country)``.

    A NULL name becomes ``''`` so that it stays a group label; names keep
    commas, spaces and non-ASCII letters. A repeated ``country_id`` would
    make a lookup ambiguous and raises ``ValueError``.
    """
    require_unique(locations, ["country_id"], "locations.country_id")
    return locations.select(
        F.col("country_id").cast("bigint").alias("country_id"),
        F.coalesce(F.col("country_name"), F.lit("")).alias("country"),
        *keep,
    )


def read_blocks(blocks: DataFrame, id_col: str = "registered_country_geoname_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """Block dimension as ``(network, country_id)``, the id taken from ``id_col``.

    ``registered_country_geoname_id`` is the country where a block is
    registered; ``geoname_id`` is where it is located. NULL ids are kept.
    """
    if id_col not in BLOCK_ID_COLUMNS:
        raise ValueError(f"id_col must be one of {BLOCK_ID_COLUMNS}, not {id_col!r}")
    return blocks.select("network", F.col(id_col).cast("bigint").alias("country_id"), *keep)
