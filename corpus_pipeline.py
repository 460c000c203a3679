"""Corpus preparation from raw documents to training sequences.

Each stage takes the documents that the stage before it left, and all but the
last return them with the columns of the ``documents`` table. ``run`` writes
every stage's result to the shared folder and reads it back, so a stage that
loses an executor repeats only its own work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm import exact_dedup, mixing, near_dedup, packing, queries, toxicity
from shoptrail.llm.common import text_bytes
from shoptrail.plans.workspace import shared_root
from shoptrail.sources.store import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose text the toxicity model, trained on all labels, does not reject."""
    labels = read_table(spark, tables, "labels").select("doc_id", "toxic")
    model = toxicity.train_on(docs.select("doc_id", "text").join(labels, "doc_id"))
    return toxicity.keep_below(docs, model, queries.TOXIC_FROM)


def as_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """Each document whole, in ``row``, beside copies of the ``columns`` that a stage works with.

    So no column of the documents can clash with those that a stage adds.
    """
    return docs.select(F.struct("*").alias("row"), *columns)


def keyed(docs: DataFrame) -> DataFrame:
    """``row`` and ``key``, which orders by id, null ids last, and tells texts with the same id apart."""
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.sha2(text_bytes("text"), 256).alias("digest"))
    return as_rows(docs, key.alias("key"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each text, white space aside, as the index of texts names it."""
    slim = docs.select("doc_id", "text")
    kept = exact_dedup.duplicate_groups(slim).where("kept").select(F.col("digest").alias("text_digest"), "keep_id").distinct()
    rows = exact_dedup.with_digest(as_rows(docs, "doc_id", "text")).select("row", "doc_id", "digest")
    named = (F.col("digest") == F.col("text_digest")) & F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return rows.join(kept, named, "left_semi").dropDuplicates(["digest"]).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document, that with the smallest id, of each near-duplicate group."""
    rows = keyed(docs)
    groups = near_dedup.near_duplicate_groups(rows.select("key", "row.text"), words=3, reach=2, doc_id="key")
    kept = groups.select(F.col("component_id").alias("key")).distinct()
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often as a mix of the sources by weight takes them."""
    mixed = mixing.mix(as_rows(docs, "doc_id", "text", "source"), queries.SOURCE_WEIGHTS)
    return mixed.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies"))).alias("copy")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token sequences whose lengths are powers of two, none crossing documents."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take ``documents`` through all stages and return the last one's result."""
    docs, folder = read_table(spark, sf_dir, "documents"), f"{shared_root(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
