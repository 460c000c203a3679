"""Packing of documents into training sequences by powers of two.

The token count of a document is split like a binary number: full sequences
first, then one piece for each set bit. Every piece is a sequence of its own,
so no sequence crosses documents and none is padded. Sequences of one length
form a bucket, from which batches are drawn.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.subwords import text_encoder

DOCS_AT_ONCE = 256


def piece_bounds(tokens: int, length: int) -> list[tuple[int, int]]:
    """Start and length of each piece of a document: longest first, all powers of two."""
    out = [(start, length) for start in range(0, tokens - length + 1, length)]
    start, bit = len(out) * length, length >> 1
    while bit:
        if (tokens - start) & bit:
            out.append((start, bit))
            start += bit
        bit >>= 1
    return out


def pack(df: DataFrame, tokenizer: str | None = None, length: int = 2048, end_id: int = 1, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token sequences of all documents, one row per sequence.

    Each text is encoded and closed with ``end_id``, so an empty or null text
    gives one sequence of one token. ``length``, a power of two, is the longest
    sequence. Returns ``doc_id``, ``start`` (tokens of the document before
    the piece), ``length`` (also the bucket), ``ids`` (little-endian unsigned
    32-bit), ``doc_tokens``, ``sequence_id`` (unique, with gaps) and ``offset``
    (place in the sequence, always 0). Repeated rows give repeated sequences.
    """
    if length < 1 or length & (length - 1):
        raise ValueError("length must be a power of two")
    folder = tokenizer or os.environ["TOKENIZER_DIR"]
    id_type = df.schema[doc_id].dataType.simpleString()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(folder).encode
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                docs = batch.slice(at, DOCS_AT_ONCE)
                of, start, size, ids, tokens = [], [], [], [], []
                for k, document in enumerate(docs.column(1).to_pylist()):
                    data = np.append(encode(document or ""), end_id).astype("<u4").tobytes()
                    for a, n in piece_bounds(len(data) // 4, length):
                        of.append(k)
                        start.append(a)
                        size.append(n)
                        ids.append(data[4 * a : 4 * (a + n)])
                        tokens.append(len(data) // 4)
                numbers = [pa.array(x, pa.int64()) for x in (start, size, tokens)]
                yield pa.RecordBatch.from_arrays([docs.column(0).take(pa.array(of, pa.int64())), *numbers, pa.array(ids, pa.binary())], ["doc_id", "start", "length", "doc_tokens", "ids"])

    slim = df.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    found = slim.mapInArrow(pieces, f"doc_id {id_type}, start long, length long, doc_tokens long, ids binary")
    return found.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
