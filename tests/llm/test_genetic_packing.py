"""Packing by breeding: every document whole, once, and hardly any room left. All texts are made up."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoptrail.llm import genetic_packing


def check_sequences(placed, room: int) -> int:
    """Fail unless documents lie in each sequence without gaps; returns the number of sequences."""
    fill: dict[int, int] = {}
    for sequence, offset, length in sorted(placed):
        assert offset == fill.get(sequence, 0)
        fill[sequence] = offset + length
    assert max(fill.values()) <= room
    return len(fill)


def test_breeding_never_loses_or_worsens():
    rng = random.Random(3)
    sizes = [rng.randint(1, 99) for _ in range(300)]
    elite = genetic_packing.best_fit([], range(300), sizes, 100, rng)
    best = genetic_packing.breed(sizes, 100, rng, elite)
    assert sorted(d for _, held in best for d in held) == list(range(300))
    assert all(free == 100 - sum(sizes[d] for d in held) >= 0 for free, held in best)
    assert -(-sum(sizes) // 100) <= len(best) <= len(elite)


def test_places_on_many_islands(spark):
    # Full sequences cut into documents, so the fewest possible number is known; a third hold one size only.
    rng, sizes = random.Random(4), [20] * 5 * 350
    for _ in range(700):
        cuts = [0, *sorted(rng.sample(range(1, 100), rng.randint(0, 4))), 100]
        sizes += [b - a for a, b in zip(cuts, cuts[1:], strict=False)]
    frame = spark.createDataFrame([(k, size, "mine") for k, size in enumerate(sizes)], "id long, length int, free string").repartition(5)
    rows = genetic_packing.place(frame, 100, island_documents=200).collect()
    assert sorted((r["id"], r["length"], r["free"]) for r in rows) == [(k, size, "mine") for k, size in enumerate(sizes)]
    assert check_sequences([(r["sequence_id"], r["offset"], r["length"]) for r in rows], 100) <= 1.01 * 1050


def test_documents_that_never_share_a_sequence(spark):
    frame = spark.range(500).select("id", F.lit(60).alias("length"))
    rows = genetic_packing.place(frame, 100, island_documents=50)
    assert rows.select("sequence_id").distinct().count() == 500
    assert genetic_packing.place(frame.limit(0), 100).count() == 0


def test_pieces_hold_every_token_once(spark):
    texts = [None, "", "one", "an end mark <|endoftext|> inside", "river stone light " * 2000, "x" * 30000, "ünï " * 341, "one"]
    frame = spark.createDataFrame([(k % 7, text, "mine") for k, text in enumerate(texts)], "doc_id int, text string, piece string")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = genetic_packing.document_pieces(frame).orderBy("doc_id", "piece").collect()
    got = {k: [r for r in rows if r["doc_id"] == k] for k in range(7)}
    assert [r["length"] for r in got[0]] == [1, len(tokenizer.encode("one").ids) + 1]
    for k in range(1, 7):
        ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in got[k]])
        assert ids.tolist() == [*tokenizer.encode(texts[k] or "", add_special_tokens=False).ids, 2]
        assert all(r["length"] == 1024 for r in got[k][1:])
        assert [r["start"] for r in got[k]] == np.cumsum([0, *[r["length"] for r in got[k][:-1]]]).tolist()
