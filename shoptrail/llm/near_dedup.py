"""Near-duplicate groups by SimHash fingerprints and vantage-point trees.

Each text gets a 64-bit fingerprint of its word shingles. Distinct fingerprints
are dealt to shards by a vantage-point tree: an inner node splits its
fingerprints by their Hamming distance from a chosen one. A fingerprint near a
border also visits the shards beyond it, so every link is found in some shard.
Inside a shard a finer tree prunes by the same triangle bounds. Shards report a
spanning forest of their links and not all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.common import checkpointed, text_bytes
from shoptrail.llm.components import component_roots

SEED = 42
LEAF = 256
DOCS_AT_ONCE = 512


def fingerprint(text: bytes, words: int) -> bytes:
    """SimHash of a UTF-8 text: bits set in over half of the hashes of its shingles.

    Words lie between ASCII white space, A-Z in lower case. A text with fewer
    than ``words`` words has one shingle, a text without words fingerprint zero.
    """
    parts = text.lower().split()
    if not parts:
        return bytes(8)
    line = b" ".join(parts)
    ends = list(accumulate([len(p) + 1 for p in parts]))
    span = min(words, len(parts))
    digest = xxhash.xxh64_digest
    shingles = zip([0, *ends[:-span]], ends[span - 1 :], strict=True)
    hashes = b"".join([digest(line[a : b - 1], SEED) for a, b in shingles])
    count = len(hashes) // 8
    # Bits are summed in blocks of 255, which a byte can count.
    bits = np.unpackbits(np.frombuffer(hashes + bytes(8 * (-count % 255)), np.uint8)).reshape(-1, 255, 64)
    return np.packbits(np.add.reduce(bits, axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64) * 2 > count).tobytes()


def with_fingerprints(df: DataFrame, words: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a long) of every row."""
    id_type = df.schema[doc_id].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                docs = batch.slice(at, DOCS_AT_ONCE)
                prints = b"".join([fingerprint(t, words) for t in docs.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([docs.column(0), pa.array(np.frombuffer(prints, ">i8").astype(np.int64))], ["doc_id", "fingerprint"])

    return df.select(F.col(f"`{doc_id}`").alias("doc_id"), text_bytes(F.col(f"`{text}`")).alias("text")).mapInArrow(hashed, f"doc_id {id_type}, fingerprint long")


def distances(points: np.ndarray, other: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ other)


def split_radius(from_vantage: np.ndarray) -> int | None:
    """Distance that halves the points best, or None if all lie at one distance."""
    upto = np.cumsum(np.bincount(from_vantage, minlength=65))
    radius = int(np.argmin(np.abs(2 * upto - len(from_vantage))))
    return radius if 0 < upto[radius] < len(from_vantage) else None


def plant(points: np.ndarray, leaves: int) -> list:
    """Nested tree over sampled points: ``[vantage, radius, inside, outside]`` or ``[]``."""
    if leaves < 2 or len(points) < 2:
        return []
    away = distances(points[1:], points[0])
    if (radius := split_radius(away)) is None:
        return []
    near = away <= radius
    return [points[0], radius, plant(points[1:][near], leaves // 2), plant(points[1:][~near], leaves // 2)]


def route(tree: list, points: np.ndarray, reach: int, number: int = 1, home: np.ndarray | None = None, rows: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Leaves that lie within ``reach`` of points: leaf, row numbers, and whether it is their home."""
    rows = np.arange(len(points)) if rows is None else rows
    home = np.ones(len(points), bool) if home is None else home
    if not len(rows):
        return
    if not tree:
        yield number, rows, home
        return
    vantage, radius, inside, outside = tree
    away = distances(points[rows], vantage).astype(int)
    near = away - reach <= radius
    yield from route(inside, points, reach, 2 * number, home[near] & (away[near] <= radius), rows[near])
    far = away + reach > radius
    yield from route(outside, points, reach, 2 * number + 1, home[far] & (away[far] > radius), rows[far])


class Forest:
    """Groups of row numbers, each named by its smallest."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            ra, rb = self.root[a], self.root[b]
            if not (apart := ra != rb).any():
                return
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(self.root, np.maximum(ra, rb), np.minimum(ra, rb))
            while (up := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = up


def close_pairs(points: np.ndarray, own: np.ndarray, seekers: np.ndarray, reach: int, found: Callable[[np.ndarray, np.ndarray], None]) -> None:
    """Report pairs of ``own`` and ``seekers`` rows within ``reach`` of each other.

    A vantage point splits the own rows; seekers go only to sides that the
    triangle bound leaves open.
    """
    if not len(own) or not len(seekers):
        return
    away = distances(points[own], points[own[0]]).astype(int)
    radius = split_radius(away) if len(own) > LEAF else None
    if radius is None:
        for at in range(0, len(seekers), LEAF):
            part = seekers[at : at + LEAF]
            for k in range(0, len(own), 16 * LEAF):
                block = own[k : k + 16 * LEAF]
                i, j = np.nonzero(np.bitwise_count(points[part][:, None] ^ points[block][None, :]) <= reach)
                found(part[i], block[j])
        return
    to = distances(points[seekers], points[own[0]]).astype(int)
    close_pairs(points, own[away <= radius], seekers[to - reach <= radius], reach, found)
    close_pairs(points, own[away > radius], seekers[to + reach > radius], reach, found)


def linked_fingerprints(prints: DataFrame, reach: int, shard_rows: int = 8192, sample_rows: int = 16384) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``reach`` bits.

    ``prints`` has distinct longs in ``fingerprint``. The shards' tree is planted
    on at most about ``sample_rows`` of them; the sample only balances the
    shards, whose number grows with the table. Visits go from the higher to the lower shard
    only, as the other direction would find the same links.
    """
    rows = prints.count()
    leaves = 1 << max(0, (rows // shard_rows)).bit_length()
    sample = prints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(max(1, rows // sample_rows))) == 0).limit(2 * sample_rows)
    tree = plant(sample.toPandas()["fingerprint"].to_numpy(np.int64).view(np.uint64), leaves)

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            stops = list(route(tree, points.view(np.uint64), reach))
            own = np.zeros(len(points), np.int64)
            for leaf, at, home in stops:
                own[at[home]] = leaf
            for leaf, at, home in stops:
                keep = home | (leaf < own[at])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(keep.sum(), leaf)), pa.array(points[at[keep]]), pa.array(home[keep])], ["shard", "fingerprint", "home"])

    def forest(shard: pd.DataFrame) -> pd.DataFrame:
        points = shard["fingerprint"].to_numpy(np.int64)
        groups = Forest(len(points))
        close_pairs(points.view(np.uint64), np.flatnonzero(shard["home"]), np.arange(len(points)), reach, groups.link)
        below = groups.root != np.arange(len(points))
        return pd.DataFrame({"a": points[below], "b": points[groups.root[below]]})

    dealt = prints.select("fingerprint").mapInArrow(visits, "shard long, fingerprint long, home boolean")
    return dealt.groupBy("shard").applyInPandas(forest, "a long, b long")


def near_duplicate_groups(df: DataFrame, words: int, reach: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its fingerprint and near-duplicate group.

    Documents link when their fingerprints differ in at most ``reach`` bits;
    groups are the connected components. Returns ``doc_id``, ``fingerprint``
    (long) and ``component_id``, the smallest id in the group (null only if all
    ids are). Null and empty texts have fingerprint zero and link like any
    other. Repeated rows stay, each with the same group.
    """
    hashed = checkpointed(with_fingerprints(df, words, doc_id, text))
    prints = checkpointed(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = component_roots(linked_fingerprints(prints, reach))
    rooted = prints.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = checkpointed(rooted.join(least, "root").select("fingerprint", "component_id"))
    return hashed.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
