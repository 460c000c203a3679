"""Packing of whole documents into as few training sequences as possible.

Documents are dealt to islands of bounded size, and each island breeds packings
of its own documents. A child takes over whole full sequences from one parent,
drops them and what overlaps them from the other, and finds the best places for
the documents set free. Then the elites migrate: of each island's best packing,
most full sequences are settled, and the others travel as they are to a new
island, where they meet sequences of other islands and are bred again. Islands
grow fewer until one is left or nothing is gained, so a packing of any number of
documents ends with hardly more sequences than their tokens need.
"""

from __future__ import annotations

import os
import random
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.common import checkpointed
from shoptrail.llm.subwords import text_encoder

ISLAND_DOCUMENTS = 2048
PARENTS = 6
GENERATIONS = 40
PATIENCE = 10
# Breeding takes far longer than reading, so islands are spread over as many tasks as there are, up to this.
MOST_TASKS = 10_000
# Shares of full sequences: taken over by a child, broken up by chance, and travelling on.
INHERITED, BROKEN, TRAVELLING = 0.2, 0.2, 0.3

# A sequence is its free room and the documents in it.
Packing = list[tuple[int, tuple[int, ...]]]


def best_fit(packing: Packing, loose: Sequence[int], sizes: Sequence[int], room: int, rng: random.Random) -> Packing:
    """``packing`` with the loose documents in the places that they fill best.

    Sequences with room are filled first, then new ones, each begun with the
    largest document left. One document or a pair that fills the room exactly goes
    first, else the largest that fits. The sizes left are kept as bits of a number, so
    all pairs are looked up at once.
    """
    shelf: dict[int, list[int]] = {}
    for document in loose:
        shelf.setdefault(sizes[document], []).append(document)
    present = sum(1 << size for size in shelf)
    mirrored = sum(1 << (room - size) for size in shelf)
    alike = rng.random() < 0.5  # pairs of like sizes leave small documents for later
    out: Packing = []

    def take(size: int) -> int:
        nonlocal present, mirrored
        document = shelf[size].pop()
        if not shelf[size]:
            present ^= 1 << size
            mirrored ^= 1 << (room - size)
        return document

    def larger_of_pair(free: int) -> int:
        """Larger size of a pair that fills the room exactly, or 0."""
        half = (free + 1) // 2
        pairs = (present & (mirrored >> (room - free))) >> half
        if free % 2 == 0 and len(shelf.get(half, ())) == 1:
            pairs &= ~1
        if not pairs:
            return 0
        return half + ((pairs & -pairs) if alike else pairs).bit_length() - 1

    def fill(free: int, held: list[int]) -> None:
        while free and (fits := present & ((2 << free) - 1)):
            size = fits.bit_length() - 1
            if size < free and (larger := larger_of_pair(free)):
                held += take(larger), take(free - larger)
                free = 0
            else:
                held.append(take(size))
                free -= size
        out.append((free, tuple(held)))

    for free, held in packing:
        if free and present:
            fill(free, list(held))
        else:
            out.append((free, held))
    while present:
        size = present.bit_length() - 1
        fill(room - size, [take(size)])
    return out


def child_of(one: Packing, other: Packing, sizes: Sequence[int], room: int, rng: random.Random) -> Packing:
    """``one`` with some full sequences of ``other`` in place of what overlaps them."""
    inherited = [sequence for sequence in other if not sequence[0] and rng.random() < INHERITED]
    placed = {document for _, held in inherited for document in held}
    kept, loose = inherited, []
    for free, held in one:
        if not placed.isdisjoint(held):
            loose += [document for document in held if document not in placed]
        elif rng.random() < (0.5 if free else BROKEN):
            loose += held
        else:
            kept.append((free, held))
    return best_fit(kept, loose, sizes, room, rng)


def _rank(packing: Packing) -> tuple[int, int]:
    """Fewer sequences first; of equally many, those with the room in one place."""
    return len(packing), -sum(free * free for free, _ in packing)


def breed(sizes: Sequence[int], room: int, rng: random.Random, elite: Packing | None = None) -> Packing:
    """The best packing found of documents with these sizes, never worse than ``elite``."""
    least = -(-sum(sizes) // room)
    parents = [elite] if elite else []
    while len(parents) < PARENTS:
        mixed = rng.sample(range(len(sizes)), len(sizes))
        cut = len(mixed) * len(parents) // PARENTS
        parents.append(best_fit(best_fit([], mixed[:cut], sizes, room, rng), mixed[cut:], sizes, room, rng))
    parents.sort(key=_rank)
    idle = 0
    for _ in range(GENERATIONS):
        fewest = len(parents[0])
        if fewest <= least or idle >= PATIENCE:
            break
        children = [child_of(*rng.sample(parents, 2), sizes, room, rng) for _ in range(PARENTS)]
        parents = sorted(parents + children, key=_rank)[:PARENTS]
        idle = 0 if len(parents[0]) < fewest else idle + 1
    return parents[0]


def _island(room: int):
    """Breeds one island's documents, from the sequences that they came in, if any."""

    def evolve(documents: pd.DataFrame) -> pd.DataFrame:
        documents = documents.sort_values(["sequence_id", "key"], ignore_index=True)
        sizes, elite = documents["size"].tolist(), None
        if documents["sequence_id"].notna().all():
            groups = documents.groupby("sequence_id", sort=False).indices.values()
            elite = [(room - sum(sizes[d] for d in group), tuple(group.tolist())) for group in groups]
        packing = breed(sizes, room, random.Random(int(documents["key"].min())), elite)
        order = [document for _, held in packing for document in held]
        out = documents.loc[order, ["key", "size"]].reset_index(drop=True)
        sequence = np.repeat(np.arange(len(packing)), [len(held) for _, held in packing])
        # A sequence is named after the smallest key in it, which no other sequence holds.
        out["sequence_id"] = out.groupby(sequence)["key"].transform("min")
        out["offset"] = out.groupby(sequence)["size"].cumsum() - out["size"]
        out["free"] = np.array([free for free, _ in packing])[sequence]
        return out

    return evolve


def place(documents: DataFrame, room: int, size: str = "length", island_documents: int = ISLAND_DOCUMENTS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to documents that fit into sequences of ``room`` tokens.

    ``size`` names a column of whole numbers from 1 to ``room``. Every row is placed
    once, repeated rows each by themselves; existing columns of the two names are
    replaced. No task holds more than about ``island_documents`` rows.
    """
    rows = checkpointed(documents.drop("sequence_id", "offset").withColumn("_key", F.monotonically_increasing_id()))
    slim = rows.select(F.col("_key").alias("key"), F.col(f"`{size}`").cast("long").alias("size"))
    full = slim.where(F.col("size") == room).select("key", F.col("key").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    settled, left = [full], slim.where(F.col("size") < room).withColumn("sequence_id", F.lit(None).cast("long"))
    before, turn = None, 0
    while count := left.count():
        islands = -(-count // island_documents)
        together = F.coalesce("sequence_id", "key")
        dealt = left.withColumn("island", F.pmod(F.xxhash64(together, F.lit(turn)), F.lit(islands)))
        kind = "key long, size long, sequence_id long, offset long, free long"
        spread = dealt.repartition(min(islands, MOST_TASKS), "island")
        bred = checkpointed(spread.groupBy("island").applyInPandas(_island(room), kind))
        travels = (F.col("free") > 0) | (F.pmod(F.xxhash64("sequence_id", F.lit(turn)), F.lit(100)) < int(100 * TRAVELLING))
        sequences = bred.where("offset = 0").agg(F.count(F.lit(1)), F.count_if(~travels)).first()
        saved = before is None or sequences[0] < before
        last = islands == 1 or not saved
        settled.append((bred if last else bred.where(~travels)).select("key", "sequence_id", "offset"))
        if last:
            break
        left, before, turn = bred.where(travels).select("key", "size", "sequence_id"), sequences[0] - sequences[1], turn + 1
    placed = settled[0]
    for part in settled[1:]:
        placed = placed.union(part)
    return rows.join(placed.withColumnRenamed("key", "_key"), "_key").drop("_key")


def document_pieces(df: DataFrame, tokenizer: str | None = None, length: int = 1024, end_id: int = 2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of all documents, in pieces of at most ``length`` tokens.

    Each text is encoded and closed with ``end_id``, so an empty or null text gives
    one token. Only a longer document is cut: its last pieces are full, its first
    takes the rest. Returns ``doc_id``, ``piece`` from 0, ``start`` (tokens of the
    document before the piece), ``length`` and ``ids`` (little-endian unsigned 32-bit).
    """
    folder = tokenizer or os.environ["TOKENIZER_DIR"]
    id_type = df.schema[doc_id].dataType.simpleString()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(folder).encode
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                rows = []
                for k, document in enumerate(batch.column(1).to_pylist()):
                    ids = np.append(encode(document or ""), end_id).astype("<u4")
                    starts = [0, *range(len(ids) % length or length, len(ids), length)]
                    rows += [(k, piece, a, b - a, ids[a:b].tobytes()) for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True))]
                of, piece, start, size, data = zip(*rows, strict=True)
                columns = [batch.column(0).take(pa.array(of)), pa.array(piece, pa.int32()), pa.array(start), pa.array(size), pa.array(data, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    slim = df.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    return slim.mapInArrow(pieces, f"doc_id {id_type}, piece int, start long, length long, ids binary")
