"""Exact deduplication through an index of live text digests.

The index is a set of cuckoo hash tables, one per shard of the digest space.
Each slot holds a short tag, and beside it the full digest, so a tag that
matches is checked against the stored digest before it counts as a hit. Texts
can be added and removed. When an insertion finds no free slot, the table is
rebuilt at twice the size from the stored digests. The index itself is a plain
DataFrame with one row per live text, which can be written, read back and
updated later with new batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.common import SPACE, checkpointed

SLOTS = 4
MOST_MOVES = 500
INDEX = "shard int, buckets int, bucket int, tag int, digest binary, keep_id long, copies long"


def with_digest(df: DataFrame, text: str = "text", out: str = "digest") -> DataFrame:
    """Add the SHA-256 digest of the text with each run of white space as one space.

    Null text counts as empty. Single spaces need no rewriting, so the pattern
    matches only longer runs and other white space.
    """
    runs = rf"[\x09-\x0D][{SPACE}]*|\x20[{SPACE}]+"
    plain = F.regexp_replace(F.coalesce(F.col(f"`{text}`"), F.lit("")), runs, " ")
    return df.withColumn(out, F.unhex(F.sha2(plain.cast("binary"), 256)))


class CuckooTable:
    """Digests of one shard with two candidate buckets each.

    The second bucket follows from the first and the tag alone, so a tag can
    move without its digest being hashed again.
    """

    def __init__(self, buckets: int):
        self.resize(buckets)

    def resize(self, buckets: int) -> None:
        self.buckets = buckets
        self.tags = [[0] * SLOTS for _ in range(buckets)]
        self.rows: list[list] = [[None] * SLOTS for _ in range(buckets)]

    def place(self, digest: bytes) -> tuple[int, int]:
        """Tag (never 0) and first bucket of a digest."""
        return int.from_bytes(digest[8:10], "little") or 1, int.from_bytes(digest[12:20], "little") % self.buckets

    def other(self, bucket: int, tag: int) -> int:
        return bucket ^ (tag * 0x5BD1E995) % self.buckets

    def find(self, digest: bytes) -> tuple[int, int] | None:
        tag, first = self.place(digest)
        for bucket in (first, self.other(first, tag)):
            for slot in range(SLOTS):
                if self.tags[bucket][slot] == tag and self.rows[bucket][slot][0] == digest:
                    return bucket, slot
        return None

    def add(self, digest: bytes, keep_id, copies: int) -> None:
        """Count copies of a text, entering it when it is new."""
        if at := self.find(digest):
            row = self.rows[at[0]][at[1]]
            row[1] = keep_id if row[1] is None else row[1] if keep_id is None else min(row[1], keep_id)
            row[2] += copies
            return
        row = [digest, keep_id, copies]
        while row is not None:
            row = self.settle(row)
            if row is not None:
                self.rebuild()

    def settle(self, row: list) -> list | None:
        """Put a row into a free slot, moving others; the row left over, if any."""
        tag, bucket = self.place(row[0])
        if 0 not in self.tags[bucket]:
            bucket = self.other(bucket, tag)
        for move in range(MOST_MOVES):
            tags, rows = self.tags[bucket], self.rows[bucket]
            if 0 in tags:
                slot = tags.index(0)
                tags[slot], rows[slot] = tag, row
                return None
            slot = move % SLOTS
            tags[slot], tag = tag, tags[slot]
            rows[slot], row = row, rows[slot]
            bucket = self.other(bucket, tag)
        return row

    def rebuild(self) -> None:
        """Double the table and enter every stored digest again."""
        stored = [row for bucket in self.rows for row in bucket if row is not None]
        size = self.buckets
        while True:
            size *= 2
            self.resize(size)
            if all(self.settle(row) is None for row in stored):
                return

    def remove(self, digest: bytes) -> None:
        """Forget a text; one that isn't there changes nothing."""
        if at := self.find(digest):
            self.tags[at[0]][at[1]], self.rows[at[0]][at[1]] = 0, None

    def frame(self, shard: int) -> pd.DataFrame:
        rows = [(shard, self.buckets, b, t, *r) for b in range(self.buckets) for t, r in zip(self.tags[b], self.rows[b], strict=True) if t]
        out = pd.DataFrame(rows, columns=["shard", "buckets", "bucket", "tag", "digest", "keep_id", "copies"])
        return out.astype({"keep_id": "Int64"})

    @classmethod
    def stored(cls, index: pd.DataFrame) -> CuckooTable:
        """The table as it was written, each row in its bucket again."""
        table = cls(int(index["buckets"].iloc[0]) if len(index) else 64)
        for bucket, tag, digest, keep, copies in zip(index["bucket"], index["tag"], index["digest"], index["keep_id"], index["copies"], strict=True):
            slot = table.tags[bucket].index(0)
            table.tags[bucket][slot] = tag
            table.rows[bucket][slot] = [bytes(digest), None if pd.isna(keep) else int(keep), copies]
        return table


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copies within an Arrow batch as one row, so that no text sends many rows to its shard."""
    for batch in batches:
        sums = pa.Table.from_batches([batch]).group_by(["shard", "digest"]).aggregate([("doc_id", "min"), ("copies", "sum")])
        yield from sums.rename_columns(["shard", "digest", "doc_id", "copies"]).to_batches()


def _shard(shards: int):
    return F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int").alias("shard")


def empty_index(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame([], INDEX)


def add_texts(index: DataFrame | None, texts: DataFrame, shards: int) -> DataFrame:
    """The index with a batch of texts (``digest``, ``doc_id``) entered.

    ``shards`` must stay the same for the life of an index. Per text it keeps
    the smallest id, null only if all ids are, and the number of copies.
    """
    counted = texts.select(_shard(shards), "digest", F.col("doc_id").cast("long").alias("doc_id"), F.lit(1).cast("long").alias("copies"))
    batch = counted.mapInArrow(_combined, "shard int, digest binary, doc_id long, copies long")

    def enter(stored: pd.DataFrame | None, new: pd.DataFrame) -> pd.DataFrame:
        table = CuckooTable(64) if stored is None else CuckooTable.stored(stored)
        for digest, doc_id, copies in zip(new["digest"], new["doc_id"].astype("object"), new["copies"], strict=True):
            table.add(bytes(digest), None if pd.isna(doc_id) else int(doc_id), int(copies))
        shard = new["shard"].iloc[0] if len(new) else stored["shard"].iloc[0]
        return table.frame(int(shard))

    if index is None:
        return batch.groupBy("shard").applyInPandas(lambda new: enter(None, new), INDEX)
    return index.groupBy("shard").cogroup(batch.groupBy("shard")).applyInPandas(enter, INDEX)


def remove_texts(index: DataFrame, texts: DataFrame, shards: int) -> DataFrame:
    """The index without the given texts (``digest``), for instance after takedowns."""
    gone = texts.select(_shard(shards), "digest").distinct()

    def forget(stored: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
        table = CuckooTable.stored(stored)
        for digest in old["digest"]:
            table.remove(bytes(digest))
        return table.frame(int((stored if len(stored) else old)["shard"].iloc[0]))

    return index.groupBy("shard").cogroup(gone.groupBy("shard")).applyInPandas(forget, INDEX)


def duplicate_groups(df: DataFrame, text: str = "text", doc_id: str = "doc_id", shard_rows: int = 4096) -> DataFrame:
    """One row per document with the id that stays for its text.

    Returns ``doc_id``, ``keep_id`` (smallest id with this text), ``group_size``,
    ``kept`` and ``digest``. Null and empty texts are equal. Rows that repeat
    both id and text are one document and share its flags; a null id is kept
    only where its text has no other. Shards hold about ``shard_rows`` texts.
    """
    slim = checkpointed(with_digest(df.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))).select("doc_id", "digest"))
    shards = max(1, -(-slim.count() // shard_rows))
    index = add_texts(None, slim, shards)
    found = slim.join(index.select("digest", "keep_id", "copies"), "digest")
    return found.select("doc_id", "keep_id", F.col("copies").alias("group_size"), F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
