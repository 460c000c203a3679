"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.plans.workspace import shared_root

# ASCII white space; ``bytes.split()`` cuts at exactly these characters too.
SPACE = r"\x20\x09-\x0D"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, its lineage cut.

    The files survive lost executors. Set
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` to have Spark remove
    them once the frame is no longer referenced.
    """
    shared_root(df.sparkSession)
    return df.checkpoint()


def text_bytes(text: str | Column) -> Column:
    """UTF-8 bytes of a text column, a null counting as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")


def id_remainder(doc_id: str | Column, modulus: int) -> Column:
    """``crc32`` of the id written as text, modulo ``modulus``; null ids give -1."""
    col = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(col.cast("string").cast("binary")) % modulus, F.lit(-1))
