"""Purchase reports as DataFrame plans.

Every function takes DataFrames and returns a DataFrame, so the same plan
serves a stored table, a partition range or a micro-batch. Rows are never
de-duplicated: events have no id, so identical rows are separate purchases.
Group values compare exactly and NULL is a group of its own. Spend is the
sum of non-NULL prices; float prices are summed as doubles, decimal prices
as decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.address import block_size, ip_to_number
from shoptrail.functions.lines import UNKNOWN_DAY, event_day
from shoptrail.functions.times import offset_minutes, written_hour, written_instant
from shoptrail.operators.checks import DataCheckError, broadcast_if_bounded
from shoptrail.operators.geo import with_known_country
from shoptrail.operators.ranges import RangeIndex, lookup, lookup_number
from shoptrail.operators.topn import top_k, top_n_per_group


def spend(price: str = "price") -> Column:
    """Sum of non-NULL prices, NULL when there are none."""
    return F.sum(F.col(price).cast("double"))


def _count(name: str = "c") -> Column:
    return F.count(F.lit(1)).alias(name)


# Counts -------------------------------------------------------------------


def category_counts(purchases: DataFrame) -> DataFrame:
    """Purchases per category: ``(category, c)``."""
    return purchases.groupBy("category").agg(_count())


def product_counts_per_category(purchases: DataFrame) -> DataFrame:
    """Purchases per product within each category: ``(category, product_name, c)``."""
    return purchases.groupBy("category", "product_name").agg(_count())


def daily_category_counts(purchases: DataFrame) -> DataFrame:
    """Purchases per stored day and category: ``(dt, category, c)``."""
    return purchases.groupBy("dt", "category").agg(_count())


def top_categories(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most bought categories, ties by category ascending."""
    return top_k(category_counts(purchases), "c", ["category"], k)


def top_categories_for_days(purchases: DataFrame, from_dt: str, to_dt: str, k: int = 10) -> DataFrame:
    """Top categories over the stored days ``from_dt..to_dt`` (text order, ends included).

    The filter is on the partition column, so a day-partitioned table reads
    only those days and a Parquet file skips row groups outside them.
    """
    days = purchases.where((F.col("dt") >= from_dt) & (F.col("dt") <= to_dt))
    return top_categories(days, k)


def top_products_per_category(purchases: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most bought products in every category, ties by name."""
    return top_n_per_group(product_counts_per_category(purchases), ["category"], "c", ["product_name"], n)


def top_products_by_spend_per_category(purchases: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest spend in every category."""
    sums = purchases.groupBy("category", "product_name").agg(spend().alias("total_sum"))
    return top_n_per_group(sums, ["category"], "total_sum", ["product_name"], n)


def hourly_purchase_profile(purchases: DataFrame) -> DataFrame:
    """Purchases and spend per hour of the written local time (NULL if unreadable)."""
    return purchases.groupBy(written_hour("purchase_dt").alias("hour")).agg(
        _count("purchases"), spend().alias("total_sum")
    )


# Country reports ------------------------------------------------------------


def country_spend(purchases: DataFrame, index: RangeIndex) -> DataFrame:
    """Purchases and spend for every resolved buyer country."""
    return with_known_country(purchases, index).groupBy("country").agg(_count("purchases"), spend().alias("total_sum"))


def top_countries_by_spend(purchases: DataFrame, index: RangeIndex, k: int = 10) -> DataFrame:
    """The ``k`` countries with the highest spend, ties by country ascending."""
    sums = with_known_country(purchases, index).groupBy("country").agg(spend().alias("total_sum"))
    return top_k(sums, "total_sum", ["country"], k)


def country_spend_share(purchases: DataFrame, index: RangeIndex) -> DataFrame:
    """Each resolved country's purchases and spend with its share of all resolved ones.

    Shares read a top-k report against the whole. The totals are taken over
    the per-country sums, one row per country, so they cost nothing extra
    and the window that spreads them is bounded by the country dimension.
    """
    sums = country_spend(purchases, index)
    everything = Window.partitionBy()
    return sums.select(
        "country",
        "purchases",
        "total_sum",
        (F.col("purchases") / F.sum("purchases").over(everything)).alias("purchase_share"),
        (F.col("total_sum") / F.sum("total_sum").over(everything)).alias("spend_share"),
    )


def daily_country_spend(purchases: DataFrame, index: RangeIndex) -> DataFrame:
    return (
        with_known_country(purchases, index)
        .groupBy("dt", "country")
        .agg(_count("purchases"), spend().alias("total_sum"))
    )


def country_category_spend(purchases: DataFrame, index: RangeIndex) -> DataFrame:
    return (
        with_known_country(purchases, index)
        .groupBy("country", "category")
        .agg(_count("purchases"), spend().alias("total_sum"))
    )


def top_categories_per_country(purchases: DataFrame, index: RangeIndex, n: int = 3) -> DataFrame:
    counts = with_known_country(purchases, index).groupBy("country", "category").agg(_count())
    return top_n_per_group(counts, ["country"], "c", ["category"], n)


def continent_spend_rollup(purchases: DataFrame, index: RangeIndex) -> DataFrame:
    """Spend per (continent, country), continent subtotals and a grand total.

    ``index`` must carry ``continent_name``. One ``ROLLUP`` computes all
    three levels from one partial aggregation.
    """
    rolled = (
        with_known_country(purchases, index)
        .rollup("continent_name", "country")
        .agg(_count("purchases"), spend().alias("total_sum"), F.grouping_id().alias("_gid"))
    )
    level = F.when(F.col("_gid") == 0, "country").when(F.col("_gid") == 1, "continent").otherwise("all")
    return rolled.select(level.alias("level"), "continent_name", "country", "purchases", "total_sum")


def distinct_addresses_per_country(purchases: DataFrame, index: RangeIndex) -> DataFrame:
    """Distinct address numbers and purchases per country.

    Rows are first combined per (country, address) so a hot address costs
    one row per map task, then counted per country.
    """
    per_address = (
        with_known_country(purchases, index, number_col="ip_num")
        .groupBy("country", "ip_num")
        .agg(_count("n"))
    )
    return per_address.groupBy("country").agg(
        F.count(F.lit(1)).alias("addresses"), F.sum("n").alias("purchases")
    )


def approx_distinct_addresses_per_country(purchases: DataFrame, index: RangeIndex, rsd: float = 0.01) -> DataFrame:
    """Like ``distinct_addresses_per_country`` with a HyperLogLog++ estimate.

    The sketch is merged map-side, so shuffle volume is one sketch per
    country per task however many addresses there are.
    """
    return (
        with_known_country(purchases, index, number_col="ip_num")
        .groupBy("country")
        .agg(_count("purchases"), F.approx_count_distinct("ip_num", rsd).alias("addresses"))
    )


def top_addresses_by_spend(purchases: DataFrame, index: RangeIndex, k: int = 20) -> DataFrame:
    """The ``k`` address numbers with the highest spend, with their country.

    Spend is aggregated per address before the lookup, so only ``k`` rows
    are resolved.
    """
    per_address = (
        purchases.select(ip_to_number("ip_address").alias("ip_num"), "price")
        .where(F.col("ip_num").isNotNull())
        .groupBy("ip_num")
        .agg(_count("purchases"), spend().alias("total_sum"))
    )
    top = top_k(per_address, "total_sum", ["ip_num"], k)
    resolved = lookup_number(top, index, "ip_num", "left")
    return resolved.select("ip_num", "country", "purchases", "total_sum")


# Quality and consistency reports -------------------------------------------


def partition_day_mismatch(purchases: DataFrame) -> DataFrame:
    """Rows stored under a day other than the day their written time names."""
    written = event_day("purchase_dt")
    return (
        purchases.select("dt", written.alias("written_day"))
        .where(F.col("written_day") != F.col("dt"))
        .groupBy("dt", "written_day")
        .agg(_count("rows"))
    )


def parse_purchase_time(purchases: DataFrame) -> DataFrame:
    """Written time as an instant, its local day and the writer's offset."""
    instant = written_instant("purchase_dt")
    return purchases.select(
        "purchase_dt",
        instant.alias("purchase_ts"),
        F.when(instant.isNotNull(), F.substring("purchase_dt", 1, 10)).alias("local_day"),
        offset_minutes("purchase_dt").alias("offset_minutes"),
        "dt",
    )


def catalogue(products: DataFrame) -> DataFrame:
    """Distinct catalogue products; a (name, category) listed with two prices is an error."""
    distinct = products.select("product_name", "category", "price").distinct()
    dup = distinct.groupBy("product_name", "category").count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DataCheckError(f"catalogue lists {dup[0]['product_name']!r}/{dup[0]['category']!r} with two prices")
    return distinct


def catalogue_price_mismatch(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Per catalogue product: matching purchases and those not at list price."""
    cat = broadcast_if_bounded(catalogue(products).withColumnRenamed("price", "list_price"))
    joined = purchases.select("product_name", "category", "price").join(cat, ["product_name", "category"])
    differs = F.col("price").isNull() | (F.col("price") != F.col("list_price"))
    return joined.groupBy("product_name", "category", "list_price").agg(
        _count("rows"), F.count_if(differs).alias("mismatched")
    )


def unknown_products(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """(name, category) pairs bought but not in the catalogue; NULL never matches."""
    pairs = broadcast_if_bounded(products.select("product_name", "category").distinct())
    bought = purchases.select("product_name", "category")
    unknown = bought.join(pairs, ["product_name", "category"], "left_anti")
    return unknown.groupBy("product_name", "category").agg(_count("rows"))


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+\z", "")


def category_variants(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Category values that are no catalogue code, and the code they become
    after trimming white space and upper-casing (NULL if none)."""
    codes = broadcast_if_bounded(products.select(F.col("category").alias("code")).distinct())
    counted = purchases.where(F.col("category").isNotNull()).groupBy("category").agg(_count("rows"))
    odd = counted.join(codes, counted["category"] == codes["code"], "left_anti")
    canon = odd.join(codes, F.upper(_strip(odd["category"])) == codes["code"], "left")
    return canon.select("category", F.col("code").alias("canonical"), "rows")


def address_to_number(purchases: DataFrame) -> DataFrame:
    """Distinct non-NULL address texts and their numbers (NULL when invalid)."""
    texts = purchases.select("ip_address").where(F.col("ip_address").isNotNull()).distinct()
    return texts.select("ip_address", ip_to_number("ip_address").alias("ip_num"))


# Block-level reports ----------------------------------------------------------


def country_address_space(ranges_with_country: DataFrame) -> DataFrame:
    """Blocks and covered addresses per country; needs ``prefix`` and ``country``."""
    return ranges_with_country.groupBy("country").agg(
        _count("blocks"), F.sum(block_size(F.col("prefix"))).alias("addresses")
    )


def top_blocks_by_purchases(purchases: DataFrame, block_index: RangeIndex, k: int = 20) -> DataFrame:
    """The ``k`` blocks holding the most purchases; needs ``network`` and ``country``."""
    per_block = (
        lookup(purchases, block_index, "ip_address", "inner")
        .groupBy("network", "country")
        .agg(_count("purchases"), spend().alias("total_sum"))
    )
    return top_k(per_block, "purchases", ["network"], k).select("network", "country", "purchases", "total_sum")


def block_hit_rate(purchases: DataFrame, block_index: RangeIndex) -> DataFrame:
    """Purchases resolved per prefix length of the holding block, with their share.

    A row with prefix NULL counts the purchases that no block holds, so the
    shares over all rows sum to one. ``blocks`` is the number of blocks of
    that length that hold at least one purchase. The counts guide the choice
    of ``bucket_bits``: long runs of short prefixes mean many buckets per
    range. Purchases aggregate per block first, so the prefix groups see one
    row per block, not one per purchase.
    """
    found = lookup(purchases, block_index, "ip_address", "left")
    per_block = found.groupBy("network").agg(_count("purchases"))
    prefix = F.split_part(F.col("network"), F.lit("/"), F.lit(2)).try_cast("int")
    per_prefix = per_block.groupBy(prefix.alias("prefix")).agg(
        F.count("network").alias("blocks"), F.sum("purchases").alias("purchases")
    )
    everything = Window.partitionBy()
    return per_prefix.withColumn("share", F.col("purchases") / F.sum("purchases").over(everything))


def proxy_satellite_purchases(purchases: DataFrame, block_index: RangeIndex) -> DataFrame:
    """Purchases and spend by the proxy and satellite flags of the holding block."""
    return (
        lookup(purchases, block_index, "ip_address", "inner")
        .groupBy("is_anonymous_proxy", "is_satellite_provider")
        .agg(_count("purchases"), spend().alias("total_sum"))
    )


def unresolved_addresses_by_reason(purchases: DataFrame, block_index: RangeIndex) -> DataFrame:
    """Rows by the first reason their address gets no country.

    ``block_index`` holds every block with its registered id as
    ``country_id`` and the location label as ``country`` plus a flag
    ``has_location`` telling whether that id names a location row.
    """
    found = lookup(purchases, block_index, "ip_address", "left", number_col="_num")
    reason = (
        F.when(F.col("ip_address").isNull(), "missing")
        .when(F.col("_num").isNull(), "invalid")
        .when(F.col("network").isNull(), "gap")
        .when(F.col("country_id").isNull(), "no_id")
        .when(~F.col("has_location"), "unknown_id")
        .otherwise("resolved")
    )
    return found.groupBy(reason.alias("reason")).agg(_count("rows"))


def located_registered_mismatch(purchases: DataFrame, block_index: RangeIndex) -> DataFrame:
    """Purchases whose block is located in another country than it is registered in.

    ``block_index`` carries the registered id and label as ``country_id`` and
    ``country``, and the located ones as ``located_id`` and ``located_country``.
    """
    differs = (
        F.col("country_id").isNotNull()
        & F.col("located_id").isNotNull()
        & (F.col("country_id") != F.col("located_id"))
    )
    hits = lookup(purchases, block_index.where(differs), "ip_address", "inner")
    # The labels depend only on the ids, so grouping by them adds no groups.
    return hits.groupBy(
        F.col("country_id").alias("registered_id"),
        F.col("located_id"),
        F.col("country").alias("registered_country"),
        F.col("located_country"),
    ).agg(_count("purchases"))


# Approximate reports ---------------------------------------------------------


def approx_price_quantiles_per_category(purchases: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile price per category.

    ``percentile_approx`` keeps a mergeable quantile summary per group with
    rank error about ``1/accuracy`` of the group size.
    """
    priced = purchases.where(F.col("price").isNotNull())
    q = F.percentile_approx(F.col("price").cast("double"), [0.5, 0.9], accuracy)
    return priced.groupBy("category").agg(_count("n"), q.alias("_q")).select(
        "category", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def approx_top_products(purchases: DataFrame, support: float = 0.01) -> DataFrame:
    """Products in at least ``support`` of all purchases, with their counts.

    Counts are combined map-side per product, so the shuffle carries one
    row per product per task; the reported count is exact, which is within
    any error bound. The threshold uses the total row count.
    """
    counts = purchases.groupBy("product_name").agg(_count("est"))
    total = purchases.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("est") >= total * support).select("product_name", "est")


# Buyers and demand -----------------------------------------------------------


def _buyer_days(purchases: DataFrame) -> DataFrame:
    """Address number and event day of every purchase that has both."""
    read = purchases.select(ip_to_number("ip_address").alias("buyer"), event_day("purchase_dt").alias("event_day"))
    return read.where(F.col("buyer").isNotNull() & (F.col("event_day") != UNKNOWN_DAY))


def daily_new_addresses(purchases: DataFrame, index: RangeIndex) -> DataFrame:
    """Buyer addresses by the event day they are first seen on and their country.

    Only one row per address is looked up in the blocks.
    """
    first = _buyer_days(purchases).groupBy("buyer").agg(F.min("event_day").alias("event_day"))
    known = lookup_number(first, index.where(F.col("country").isNotNull()), "buyer", "inner")
    return known.groupBy("event_day", "country").agg(_count("new_addresses"))


def weekly_buyer_retention(purchases: DataFrame) -> DataFrame:
    """Of the buyers first seen in a week, how many buy in that and each later week.

    A buyer shrinks to the set of its weeks within each task, so an address
    with very many purchases is no burden to the one that merges its sets.
    """
    week = F.trunc(F.col("event_day").cast("date"), "week")
    buyers = _buyer_days(purchases).groupBy("buyer").agg(F.collect_set(week).alias("weeks"))
    active = buyers.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    later = (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    return active.groupBy("cohort_week", later).agg(_count("buyers"))


def category_price_bands(purchases: DataFrame, products: DataFrame, width: int = 10_000) -> DataFrame:
    """Catalogue products, their purchases and spend per category and list-price band.

    A product listed at several prices has the lowest. Bands without any
    purchase stay, with NULL spend.
    """
    keys = ["category", "product_name"]
    band = (F.floor(F.col("list_price") / width) * width).cast("bigint").alias("band_from")
    listed = products.groupBy(*keys).agg(F.min("price").alias("list_price")).select(*keys, band)
    sold = purchases.groupBy(*keys).agg(_count("sold"), spend().alias("spent"))
    return (
        listed.join(sold, keys, "left")
        .groupBy("category", "band_from")
        .agg(
            _count("products"),
            F.coalesce(F.sum("sold"), F.lit(0)).alias("purchases"),
            F.sum("spent").alias("total_sum"),
        )
    )


def products_bought_together(purchases: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """For each catalogue product, the ``n`` others that most of its buyers also bought.

    A buyer's purchases shrink to a set of catalogue products before any pair
    is formed, and pairs are counted within tasks, so the shuffle holds at most
    one row per pair of products and task.
    """
    names = products.select("product_name").distinct()
    bought = purchases.select(ip_to_number("ip_address").alias("buyer"), "product_name").where(F.col("buyer").isNotNull())
    baskets = bought.join(broadcast_if_bounded(names), "product_name").groupBy("buyer").agg(F.collect_set("product_name").alias("basket"))
    one = baskets.select("basket", F.explode("basket").alias("product_name"))
    pairs = one.select("product_name", F.explode(F.filter("basket", lambda other: other > F.col("product_name"))).alias("related_name"))
    counted = pairs.groupBy("product_name", "related_name").agg(_count("buyers"))
    turned = counted.select(F.col("related_name").alias("product_name"), F.col("product_name").alias("related_name"), "buyers")
    return top_n_per_group(counted.union(turned), ["product_name"], "buyers", ["related_name"], n)
