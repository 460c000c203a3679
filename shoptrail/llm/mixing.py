"""Mixing of sources to target weights without sorting the corpus.

Each document has a fixed hash. A source's share is a threshold on that hash,
found from histograms: sizes are summed by source and hash bucket, the bucket
in which the budget runs out is split into finer buckets, and so on. A larger
budget only raises the threshold, so smaller mixes are contained in larger
ones, and the final selection is a filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.common import SPACE, checkpointed
from shoptrail.operators.checks import broadcast_if_bounded

DIGIT_BITS = 10
LEVELS = 6
HASH_BITS = DIGIT_BITS * LEVELS


def word_count(text: str) -> Column:
    """Number of words between ASCII white space; null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most_repeats: float) -> DataFrame:
    """Target of each source: shares of the whole by weight, capped and reshared.

    ``sizes`` has one row per source (``source``, ``source_size``). Sources take
    ``weights`` in code-point order, repeating, null last. A target stops at
    ``most_repeats`` times the source's size; what is left over goes to the
    others by weight. Sources fill up in the order of cap over weight, so one
    pass over that order finds the common level of those that don't.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    weighed = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most_repeats)))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, every = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    heft = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = weighed.withColumn("level", left / heft)
    open_level = F.min(F.when(F.col("cap") > F.col("level") * F.col("weight"), F.struct(F.col("cap") / F.col("weight"), F.col("level")))).over(every)
    target = F.when(F.col("cap") <= F.col("level") * F.col("weight"), F.col("cap")).otherwise(open_level["level"] * F.col("weight"))
    return level.select("source", "source_size", target.alias("target"))


def hash_thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """Hash threshold of each source up to which document sizes fill its budget.

    ``sized`` has ``source``, ``size`` and ``hash`` in ``[0, 2**HASH_BITS)``;
    ``budgets`` has ``source`` and ``budget``. Each level reads only documents in
    the bucket that the level before left open. The document on the border is
    taken when that brings the total nearer to the budget. Returns ``source``
    and ``threshold``: hashes below it are taken.
    """
    state = budgets.select("source", F.col("budget").cast("double").alias("left"), F.lit(0).cast("long").alias("prefix"))
    by_bucket = Window.partitionBy("source").orderBy("digit")
    for level in range(LEVELS):
        shift = HASH_BITS - DIGIT_BITS * (level + 1)
        digits = F.shiftright(F.col("hash"), shift)
        open_rows = sized.alias("d").join(
            broadcast_if_bounded(state).alias("s"),
            F.col("d.source").eqNullSafe(F.col("s.source")) & (F.shiftright(F.col("hash"), shift + DIGIT_BITS) == F.col("prefix")),
        )
        sums = open_rows.groupBy(F.col("d.source").alias("source"), "prefix", "left", digits.alias("digit")).agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("docs"))
        border = (
            sums.withColumn("upto", F.sum("size").over(by_bucket))
            .where(F.col("upto") > F.col("left"))
            .withColumn("rank", F.row_number().over(by_bucket))
            .where(F.col("rank") == 1)
            .select(F.col("source").alias("s"), F.col("digit"), (F.col("left") - F.col("upto") + F.col("size")).alias("rest"), F.col("size").alias("last"), F.col("docs"))
        )
        # No border: the budget takes all that the open bucket holds.
        found = state.select("source", "prefix").join(border, F.col("source").eqNullSafe(F.col("s")), "left")
        full = (F.col("prefix") + 1) * (1 << DIGIT_BITS)
        state = checkpointed(found.select("source", F.coalesce("rest", F.lit(0.0)).alias("left"), F.coalesce("digit", full).alias("prefix"), F.coalesce("last", F.lit(0)).alias("last"), F.coalesce("docs", F.lit(0)).alias("docs")))
        if level == LEVELS - 1 or state.where("docs > 1").isEmpty():
            break
    nearer = F.when((F.col("docs") > 0) & (F.col("left") * 2 >= F.col("last")), 1).otherwise(0)
    return state.select("source", F.shiftleft(F.col("prefix") + nearer, shift).alias("threshold"))


def mix(df: DataFrame, weights: Sequence[float], most_repeats: int = 3, keys: Sequence[str] = ("doc_id",), text: str = "text", source: str = "source", seed: int = 0) -> DataFrame:
    """Add how often each document appears in a mix of sources by weight.

    Adds ``size`` (words), ``source_size``, ``target`` (words for the source) and
    ``copies``: whole repeats of the source, plus one for documents whose hash
    lies below the source's threshold. No document has more than
    ``most_repeats`` copies. Documents without words count nothing; a source
    without words has target 0. Null sources form a source of their own.
    """
    hashed = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[F.col(f"`{k}`") for k in keys]), 64 - HASH_BITS)
    slim = checkpointed(df.select(F.col(f"`{source}`").alias("source"), word_count(text).alias("size"), hashed.alias("hash")))
    sizes = slim.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.coalesce(F.floor(F.col("target") / F.when(F.col("source_size") > 0, F.col("source_size"))), F.lit(0))
    plan = checkpointed(source_targets(sizes, weights, most_repeats).withColumn("whole", whole))
    borders = hash_thresholds(slim, plan.select("source", (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget")))
    of_source = plan.join(borders.withColumnRenamed("source", "__of"), F.col("source").eqNullSafe(F.col("__of"))).select(
        F.col("source").alias("__source"), F.col("source_size").alias("__source_size"), F.col("target").alias("__target"), F.col("whole").alias("__whole"), F.col("threshold").alias("__threshold")
    )
    added = {"size": word_count(text), "source_size": F.col("__source_size"), "target": F.col("__target")}
    copies = F.col("__whole") + F.when(hashed < F.col("__threshold"), 1).otherwise(0)
    kept = [F.col(f"`{c}`") for c in df.columns if c not in (*added, "copies")]
    joined = df.join(broadcast_if_bounded(of_source), F.col(f"`{source}`").eqNullSafe(F.col("__source")))
    return joined.select(*kept, *[v.alias(k) for k, v in added.items()], F.least(copies, F.lit(most_repeats)).cast("int").alias("copies"))
