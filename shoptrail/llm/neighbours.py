"""Approximate nearest neighbours along shifted space-filling curves.

Vectors are projected to a few dimensions, several times with other axes and
offsets, and ordered along a Hilbert curve each time. Near vectors tend to lie
near each other on at least one of the curves. Each curve is cut into blocks of
equally many rows; a query is compared with the blocks around its own place, and
the best matches of all curves are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.common import checkpointed

BITS = 10
TIE_BITS = 20
QUERIES_AT_ONCE = 512


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position of integer points, each coordinate below ``2**bits``, on the Hilbert curve."""
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for axis in x:
            turned = (axis & bit) > 0
            swap = np.where(turned, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(turned, low, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << 1) | ((axis >> level) & 1)
    return key


class Curves:
    """Seeded axes and offsets of all curves for vectors of one length."""

    def __init__(self, length: int, curves: int, dims: int, seed: int):
        rng = np.random.default_rng(seed)
        self.axes = [np.linalg.qr(rng.normal(size=(length, min(dims, length))))[0] for _ in range(curves)]
        self.offsets = rng.uniform(0, 1, (curves, min(dims, length)))

    def keys(self, ids: np.ndarray, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Each curve's keys, by direction only; equal places are told apart by a hash of the id."""
        tie = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - TIE_BITS)).astype(np.int64)
        unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit *= np.sqrt(vectors.shape[1]) / np.linalg.norm(unit, axis=1, keepdims=True)
        for axes, offset in zip(self.axes, self.offsets, strict=True):
            spread = 1 / (1 + np.exp(-1.702 * (unit @ axes)))  # about even in [0, 1)
            yield hilbert_keys(((spread + offset) / 2 * ((1 << BITS) - 1)).astype(np.int64)) << TIE_BITS | tie


def _vectors(column: pa.Array | pd.Series, length: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else np.concatenate(column.to_numpy())
    return np.asarray(values, np.float64).reshape(-1, length)


def usable(vector: Column, length: int) -> Column:
    """Whether a vector has the length, no null or non-finite component, and is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == length) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def best_of(queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per query its ``k`` largest inner products: query numbers, ids and scores; smaller ids win ties.

    The scores are summed in one fixed order, so equal vectors get equal scores.
    """
    rough = queries @ rows.T
    if rough.shape[1] > k:
        border = np.partition(rough, -k, axis=1)[:, -k]
        at, of = np.nonzero(rough >= (border - 1e-9 * np.maximum(1, np.abs(border)))[:, None])
    else:
        at, of = (x.ravel() for x in np.indices(rough.shape))
    score = (queries[at] * rows[of]).sum(axis=1)
    order = np.lexsort((ids[of], -score, at))
    at, of, score = at[order], of[order], score[order]
    rank = np.arange(len(at)) - np.searchsorted(at, at)
    return at[rank < k], ids[of][rank < k], score[rank < k]


def nearest(df: DataFrame, is_query: Column, k: int, curves: int = 8, dims: int = 4, window: float = 0.2, block_rows: int = 2048, vec_id: str = "vec_id", vector: str = "embedding", seed: int = 0) -> DataFrame:
    """The ``k`` nearest found rows of every query row, by inner product.

    ``is_query`` selects the queries; every usable row but the query itself is a
    candidate. ``window`` is the share of each curve that a query is compared
    with. Vectors spread evenly in many dimensions have no near places to rely
    on and need a wide window; clustered ones do with far less. A table of one
    block is searched whole. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; smaller ids come first among equals.

    Vectors that are null, zero, of another length than most, or hold null or
    non-finite components take no part. Of equal vectors, the ``k + 1``
    smallest ids stand for all, as no other can be in a result, and equal
    queries are searched once. Rows that repeat an id and vector count once.
    """
    slim = df.select(F.col(f"`{vec_id}`").cast("long").alias("vec_id"), F.col(f"`{vector}`").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    common = slim.where("vec_id IS NOT NULL AND size(vector) > 0").groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = common["n"] if common else 1
    usual = slim.where(F.col("vec_id").isNotNull() & usable(F.col("vector"), length))
    usual = usual.withColumn("vector", F.transform("vector", lambda x: x + 0))  # no negative zeros
    first_ids = Window.partitionBy("vector").orderBy("vec_id")
    rows = checkpointed(usual.withColumn("n", F.dense_rank().over(first_ids)).where(F.col("n") <= k + 1).select("vec_id", "vector").dropDuplicates(["vec_id"]))
    asking = usual.where("asks").select(F.col("vec_id").alias("query_id"), "vector")
    asked = checkpointed(asking.groupBy("vector").agg(F.min("query_id").alias("vec_id")).select("vec_id", "vector"))

    blocks = max(1, -(-rows.count() // block_rows))
    reach = int(np.ceil(window * blocks / 2)) if blocks > 1 else 0
    lines = Curves(length, curves if blocks > 1 else 1, dims, seed)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for curve, keys in enumerate(lines.keys(batch.column(0).to_numpy(), _vectors(batch.column(1), length))):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), curve)), pa.array(keys)], ["curve", "key"])

    cuts = np.zeros((len(lines.axes), blocks - 1), np.int64)
    if blocks > 1:
        shares = [i / blocks for i in range(1, blocks)]
        keys = rows.mapInArrow(placed, "curve long, key long")
        for row in keys.groupBy("curve").agg(F.percentile_approx("key", shares, 50 * blocks).alias("cuts")).collect():
            cuts[row["curve"]] = row["cuts"]

    def dealt(visits: bool):
        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for curve, keys in enumerate(lines.keys(batch.column(0).to_numpy(), _vectors(batch.column(1), length))):
                    own = np.searchsorted(cuts[curve], keys)
                    start = np.clip(own - reach, 0, max(0, blocks - 2 * reach - 1)) if visits else own
                    for step in range(min(blocks, 2 * reach + 1) if visits else 1):
                        yield pa.RecordBatch.from_arrays([pa.array(curve * blocks + start + step), batch.column(0), batch.column(1)], ["block", "vec_id", "vector"])

        return deal

    def compare(queries: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(stored):
            block, ids = _vectors(stored["vector"], length), stored["vec_id"].to_numpy()
            for at in range(0, len(queries), QUERIES_AT_ONCE):
                part = queries.iloc[at : at + QUERIES_AT_ONCE]
                of, near, score = best_of(_vectors(part["vector"], length), block, ids, k + 1)
                found.append(pd.DataFrame({"asked": part["vec_id"].to_numpy()[of], "vec_id": near, "score": score}))
        return pd.concat(found) if found else pd.DataFrame({"asked": [], "vec_id": [], "score": []})

    kind = f"block long, vec_id long, vector {rows.schema['vector'].dataType.simpleString()}"
    pairs = asked.mapInArrow(dealt(True), kind).groupBy("block").cogroup(rows.mapInArrow(dealt(False), kind).groupBy("block"))
    merged = pairs.applyInPandas(compare, "asked long, vec_id long, score double").groupBy("asked", "vec_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("asked").orderBy(F.desc("score"), "vec_id")
    short = merged.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k + 1).drop("rank")
    named = asking.distinct().join(asked.withColumnRenamed("vec_id", "asked"), "vector").select("query_id", "asked")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    answers = named.join(short, "asked").where("vec_id <> query_id").withColumn("rank", F.row_number().over(order))
    return answers.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
