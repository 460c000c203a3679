"""Batch jobs over a folder of stored tables.

Each job takes a ``SparkSession`` and the folder holding ``purchases``,
``purchase_lines``, ``products``, ``locations`` and ``blocks`` as Parquet,
and returns its result as a DataFrame. Jobs that write take their output
location from ``shoptrail.plans.workspace``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.lines import UNKNOWN_DAY, event_day, line_field
from shoptrail.functions.times import written_instant
from shoptrail.operators import quality
from shoptrail.operators.checks import broadcast_if_bounded
from shoptrail.operators.geo import country_index, enrich_country
from shoptrail.operators.ranges import (
    RangeIndex,
    block_ranges,
    build_range_index,
    coalesce_ranges,
    country_ranges,
    overlapping_pairs,
    parsed_networks,
    with_prefix,
)
from shoptrail.operators.sampling import sample_purchases
from shoptrail.operators.udf import apply_find_country, register_find_country
from shoptrail.plans import buyers, reporting, reports
from shoptrail.plans.workspace import workspace
from shoptrail.sources.geo import read_blocks, read_locations
from shoptrail.sources import sketches
from shoptrail.sources.lines import parse_purchases, to_purchase_lines, write_lines
from shoptrail.sources.store import read_table


class Tables:
    """The stored tables of one folder, and the dimensions derived from them."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in ("purchases", "purchase_lines", "products", "locations", "blocks"):
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)

    def country_index(self, id_col: str = "registered_country_geoname_id", location_columns=()) -> RangeIndex:
        return country_index(self.blocks, self.locations, id_col, location_columns=tuple(location_columns))

    def block_index(self) -> RangeIndex:
        """Every block, NULL ids included, with its flags and both country labels."""
        locs = read_locations(self.locations)
        reg = locs.select(
            F.col("country_id"), F.col("country"), F.lit(True).alias("has_location")
        )
        loc = locs.select(F.col("country_id").alias("located_id"), F.col("country").alias("located_country"))
        src = self.blocks.select(
            "network",
            F.col("registered_country_geoname_id").alias("country_id"),
            F.col("geoname_id").alias("located_id"),
            "is_anonymous_proxy",
            "is_satellite_provider",
        )
        blocks = parsed_networks(src, ["country_id", "located_id", "is_anonymous_proxy", "is_satellite_provider"])
        labelled = blocks.join(broadcast_if_bounded(reg), "country_id", "left").join(
            broadcast_if_bounded(loc), "located_id", "left"
        )
        labelled = labelled.withColumn("has_location", F.coalesce("has_location", F.lit(False)))
        payload = [
            "network",
            "country_id",
            "country",
            "has_location",
            "located_id",
            "located_country",
            "is_anonymous_proxy",
            "is_satellite_provider",
        ]
        return build_range_index(labelled, payload)


# Purchase table reports --------------------------------------------------------


def category_counts(spark: SparkSession, base: str) -> DataFrame:
    return reports.category_counts(Tables(spark, base).purchases)


def product_counts_per_category(spark: SparkSession, base: str) -> DataFrame:
    return reports.product_counts_per_category(Tables(spark, base).purchases)


def daily_category_counts(spark: SparkSession, base: str) -> DataFrame:
    return reports.daily_category_counts(Tables(spark, base).purchases)


def top_categories(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return reports.top_categories(Tables(spark, base).purchases, k)


def top_categories_for_days(
    spark: SparkSession, base: str, from_dt: str = "2018-10-19", to_dt: str = "2018-10-26", k: int = 10
) -> DataFrame:
    return reports.top_categories_for_days(Tables(spark, base).purchases, from_dt, to_dt, k)


def top_products_per_category(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    return reports.top_products_per_category(Tables(spark, base).purchases, n)


def top_products_by_spend_per_category(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    return reports.top_products_by_spend_per_category(Tables(spark, base).purchases, n)


def hourly_purchase_profile(spark: SparkSession, base: str) -> DataFrame:
    return reports.hourly_purchase_profile(Tables(spark, base).purchases)


def partition_day_mismatch(spark: SparkSession, base: str) -> DataFrame:
    return reports.partition_day_mismatch(Tables(spark, base).purchases)


def parse_purchase_time(spark: SparkSession, base: str) -> DataFrame:
    return reports.parse_purchase_time(Tables(spark, base).purchases)


def address_to_number(spark: SparkSession, base: str) -> DataFrame:
    return reports.address_to_number(Tables(spark, base).purchases)


def approx_price_quantiles_per_category(spark: SparkSession, base: str) -> DataFrame:
    return reports.approx_price_quantiles_per_category(Tables(spark, base).purchases)


def approx_top_products(spark: SparkSession, base: str, support: float = 0.01) -> DataFrame:
    return reports.approx_top_products(Tables(spark, base).purchases, support)


def catalogue_price_mismatch(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.catalogue_price_mismatch(t.purchases, t.products)


def unknown_products(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.unknown_products(t.purchases, t.products)


def category_variants(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.category_variants(t.purchases, t.products)


# Country reports ------------------------------------------------------------------


def enrich_purchases(spark: SparkSession, base: str) -> DataFrame:
    """Every purchase with the buyer's country, one output row per input row."""
    t = Tables(spark, base)
    return enrich_country(t.purchases, t.country_index())


def country_spend(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.country_spend(t.purchases, t.country_index())


def top_countries_by_spend(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    t = Tables(spark, base)
    return reports.top_countries_by_spend(t.purchases, t.country_index(), k)


def country_spend_by_location_id(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.country_spend(t.purchases, t.country_index(id_col="geoname_id"))


def country_spend_share(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.country_spend_share(t.purchases, t.country_index())


def daily_country_spend(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.daily_country_spend(t.purchases, t.country_index())


def country_category_spend(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.country_category_spend(t.purchases, t.country_index())


def top_categories_per_country(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    t = Tables(spark, base)
    return reports.top_categories_per_country(t.purchases, t.country_index(), n)


def continent_spend_rollup(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.continent_spend_rollup(t.purchases, t.country_index(location_columns=["continent_name"]))


def distinct_addresses_per_country(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.distinct_addresses_per_country(t.purchases, t.country_index())


def approx_distinct_addresses_per_country(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.approx_distinct_addresses_per_country(t.purchases, t.country_index())


def top_addresses_by_spend(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    t = Tables(spark, base)
    return reports.top_addresses_by_spend(t.purchases, t.country_index(), k)


def top_blocks_by_purchases(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    t = Tables(spark, base)
    return reports.top_blocks_by_purchases(t.purchases, t.block_index(), k)


def block_hit_rate(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.block_hit_rate(t.purchases, t.block_index())


def proxy_satellite_purchases(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.proxy_satellite_purchases(t.purchases, t.block_index())


def unresolved_addresses_by_reason(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.unresolved_addresses_by_reason(t.purchases, t.block_index())


def located_registered_mismatch(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.located_registered_mismatch(t.purchases, t.block_index())


def find_country_function(spark: SparkSession, base: str, name: str = "findCountry") -> DataFrame:
    """Register ``findCountry`` for the session and apply it to every distinct address."""
    t = Tables(spark, base)
    index = t.country_index()
    ranges = index.table.select("ip_start", "ip_end", "country").distinct()
    register_find_country(spark, ranges, name)
    return apply_find_country(spark, t.purchases, name)


# Dimension jobs ----------------------------------------------------------------------


def read_locations_job(spark: SparkSession, base: str) -> DataFrame:
    return read_locations(Tables(spark, base).locations)


def read_blocks_job(spark: SparkSession, base: str, id_col: str = "registered_country_geoname_id") -> DataFrame:
    return read_blocks(Tables(spark, base).blocks, id_col)


def block_ranges_job(spark: SparkSession, base: str, id_col: str = "registered_country_geoname_id") -> DataFrame:
    """Kept blocks as inclusive ranges; fails when two of them overlap."""
    ranges = block_ranges(read_blocks(Tables(spark, base).blocks, id_col))
    build_range_index(ranges, ["network", "country_id"])
    return ranges


def country_ranges_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    ranges = block_ranges(read_blocks(t.blocks))
    labelled = country_ranges(ranges, read_locations(t.locations))
    build_range_index(labelled, ["country_id", "country"])
    return labelled.select("ip_start", "ip_end", "country_id", "country")


def coalesce_country_ranges(spark: SparkSession, base: str) -> DataFrame:
    ranges = block_ranges(read_blocks(Tables(spark, base).blocks))
    build_range_index(ranges, ["country_id"])
    return coalesce_ranges(ranges)


def country_address_space(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    ranges = parsed_networks(read_blocks(t.blocks), ["country_id"]).where(F.col("country_id").isNotNull())
    build_range_index(ranges, ["country_id"])
    labelled = country_ranges(ranges, read_locations(t.locations))
    return reports.country_address_space(labelled)


def block_overlap_check(spark: SparkSession, base: str) -> DataFrame:
    """Every pair of blocks, NULL ids included, whose ranges share an address."""
    return overlapping_pairs(with_prefix(Tables(spark, base).blocks))


# Line jobs --------------------------------------------------------------------------


def parse_purchase_lines(spark: SparkSession, base: str) -> DataFrame:
    return parse_purchases(Tables(spark, base).purchase_lines)


def tag_event_day(spark: SparkSession, base: str) -> DataFrame:
    """Each line with its event day from the written time field."""
    lines = Tables(spark, base).purchase_lines
    return lines.select("value", event_day(line_field("value", 3)).alias("dt"))


def tag_event_day_whole_line(spark: SparkSession, base: str) -> DataFrame:
    """Each line with the first date-like text anywhere in it as its day."""
    lines = Tables(spark, base).purchase_lines
    return lines.select("value", event_day("value").alias("dt"))


def to_purchase_lines_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write purchases as plain text lines and return the written lines."""
    path = out or workspace(spark, "purchase-lines")
    write_lines(to_purchase_lines(Tables(spark, base).purchases), path)
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))


def validate_purchase_lines(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Flag every line; lines failing a rule are written to a quarantine folder."""
    t = Tables(spark, base)
    flagged = quality.validate_lines(t.purchase_lines, t.products, keep=("value", "arrival_ts"))
    path = quarantine or workspace(spark, "quarantine")
    flagged.where(~F.col("valid")).select(
        "value", "arrival_ts", quality.failed_rules(flagged).alias("failed_rules")
    ).write.parquet(path)
    return flagged


def purchase_quality_summary(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return quality.quality_summary(quality.validate_lines(t.purchase_lines, t.products))


def late_arrival_profile(spark: SparkSession, base: str) -> DataFrame:
    """Lines per written event day and whole days between event and arrival."""
    lines = Tables(spark, base).purchase_lines
    written = line_field("value", 3)
    instant = written_instant(written)
    late = F.floor((F.unix_micros("arrival_ts") - F.unix_micros(instant)) / F.lit(86_400_000_000)).cast("int")
    return (
        lines.select(F.substring(written, 1, 10).alias("event_day"), late.alias("late_days"), instant.alias("_i"))
        .where(F.col("_i").isNotNull())
        .groupBy("event_day", "late_days")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def daily_unknown_day_lines(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC arrival day: lines, and lines whose written time gives no event day.

    Lines without a readable day are routed to the ``unknown`` day folder; a
    rise on some arrival day points at a collector clock or a new writer
    format. One aggregation with map-side combining per arrival day.
    """
    lines = Tables(spark, base).purchase_lines
    arrival = F.date_from_unix_date(F.floor(F.unix_seconds("arrival_ts") / 86400).cast("int")).cast("string")
    unknown = event_day(line_field("value", 3)) == F.lit(UNKNOWN_DAY)
    return lines.groupBy(arrival.alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(unknown).alias("unknown_lines")
    )


def resent_line_report(spark: SparkSession, base: str) -> DataFrame:
    """Line texts seen more than once, with copies and first and last arrival."""
    lines = Tables(spark, base).purchase_lines
    return (
        lines.groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("arrival_ts").alias("first_arrival"),
            F.max("arrival_ts").alias("last_arrival"),
        )
        .where(F.col("copies") > 1)
    )


def sample_purchases_job(spark: SparkSession, base: str, n: int = 1_000_000, seed: int = 42) -> DataFrame:
    t = Tables(spark, base)
    return sample_purchases(spark, t.products, t.blocks, n=n, seed=seed)


# Buyers and demand -----------------------------------------------------------------


def daily_new_addresses(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.daily_new_addresses(t.purchases, t.country_index())


def weekly_buyer_retention(spark: SparkSession, base: str) -> DataFrame:
    return reports.weekly_buyer_retention(Tables(spark, base).purchases)


def category_price_bands(spark: SparkSession, base: str, width: int = 10_000) -> DataFrame:
    t = Tables(spark, base)
    return reports.category_price_bands(t.purchases, t.products, width)


def products_bought_together(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    t = Tables(spark, base)
    return reports.products_bought_together(t.purchases, t.products, n)


# Through time ----------------------------------------------------------------------


def previous_price_paid(spark: SparkSession, base: str) -> DataFrame:
    return buyers.previous_price_paid(Tables(spark, base).purchases)


def visits_in_busy_periods(spark: SparkSession, base: str) -> DataFrame:
    return buyers.visits_in_busy_periods(Tables(spark, base).purchases)


def country_spend_trend(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return buyers.country_spend_trend(t.purchases, t.country_index())


def active_buyers_per_country(spark: SparkSession, base: str, days: int = 28, path: str | None = None) -> DataFrame:
    """Distinct buyers per country in the ``days`` days up to each stored day, from daily sketches.

    The sketches are stored under ``path``; the answers read nothing else.
    """
    t = Tables(spark, base)
    path = path or workspace(spark, "daily-buyers")
    sketches.store_daily_buyers(buyers.daily_buyers(t.purchases, t.country_index()), path)
    dts = [row["dt"] for row in t.purchases.select("dt").distinct().where(sketches.real_day("dt").isNotNull()).collect()]
    return sketches.trailing_buyers(spark, path, sorted(dts), days)


# Stored lines ----------------------------------------------------------------------


def build_reporting_table(spark: SparkSession, base: str, table: str | None = None, quarantine: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    table, quarantine = table or workspace(spark, "reporting"), quarantine or workspace(spark, "quarantine")
    return reporting.build_reporting_table(t.purchase_lines, t.products, t.country_index(), table, quarantine)
