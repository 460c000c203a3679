"""Jobs over a folder of tables, one function of ``(spark, tables_dir)`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm import exact_dedup, genetic_packing, lm_scoring, mixing, near_dedup, neighbours, packing, repetition, sharding, surrogates, toxicity, url_filters, whitening
from shoptrail.llm.common import id_remainder, text_bytes
from shoptrail.sources.store import read_table

# Host, path and verdict.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
SHARDS = 40
SOURCE_WEIGHTS = (1, 2, 3)
TOXIC_FROM = 0.3


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """The rule that decides each crawled page's URL, and its verdict."""
    pages = read_table(spark, tables, "pages").select("page_id", "url")
    return url_filters.judge_urls(pages, url_filters.rule_frame(spark, URL_RULES)).drop("url")


def private_data_replaced(spark: SparkSession, tables: str) -> DataFrame:
    """Documents with personal data and secrets replaced by surrogates.

    A production run passes a key of its own from a secret store.
    """
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return surrogates.with_surrogates(docs, key="corpus surrogates")


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of each document, learned from three quarters of the labels.

    ``held_out`` marks documents whose labels the model never saw.
    """
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    held_out = id_remainder("doc_id", 4) == 2
    model = toxicity.train_on(docs.select("doc_id", "text").join(labels.select("doc_id", "toxic"), "doc_id").where(~held_out))
    scores = toxicity.with_toxicity(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Shard and slot of each document in a seeded shuffle, with text size and checksum."""
    docs = read_table(spark, tables, "documents")
    text = F.col("text").cast("binary")
    slim = docs.select("doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"), F.crc32(text_bytes("text")).alias("text_crc32"))
    dealt = sharding.deal_to_shards(slim, SHARDS, ["doc_id"])
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from each document."""
    mixed = mixing.mix(read_table(spark, tables, "documents"), SOURCE_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The document that stays for each text, white space aside."""
    groups = exact_dedup.duplicate_groups(read_table(spark, tables, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where the tokens of each document lie in the training sequences."""
    pieces = packing.pack(read_table(spark, tables, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    groups = near_dedup.near_duplicate_groups(read_table(spark, tables, "documents"), words=3, reach=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The twenty nearest embeddings of every twentieth one."""
    return neighbours.nearest(read_table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """log10 probability of each document under a word-count and an attention model.

    ``held_out`` marks documents that neither model has seen.
    """
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    held_out = id_remainder("doc_id", 7) == 2
    return lm_scoring.score_texts(docs, docs.where(~held_out)).withColumn("held_out", held_out)


def run_report(docs: DataFrame) -> DataFrame:
    """The periodic runs of each document in short: their number, the strongest one and checksums.

    The strongest run repeats its period most often; of equals the first counts.
    ``runs_sha256`` covers a line ``start,length,period`` for every run,
    ``collapsed_sha256`` the text without the repeats.
    """
    found = repetition.periodic_runs(docs)
    more = lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)
    found = found.withColumn("top", F.when(F.size("runs") > 0, F.reduce("runs", F.get("runs", F.lit(0)), more)))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The first 32 whitened components of every embedding, with checks of the fit.

    ``deviation`` is null where it is too large for a long.
    """
    vectors = read_table(spark, tables, "embeddings")
    model = whitening.fit(vectors, components=32)
    checks = {"n": F.lit(model.count if model else 0).cast("long"), "identity_error": F.lit(whitening.identity_error(vectors, model) if model else 0.0)}
    rows = whitening.whitened(vectors, model).withColumn("deviation", F.col("deviation").try_cast("long")).withColumns(checks)
    return rows.select("vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")


def tightly_packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document lies in as few sequences of 1,024 tokens as can be found.

    The ids are reduced to checksums before the pieces are placed, so that they
    are never shuffled.
    """
    pieces = genetic_packing.document_pieces(read_table(spark, tables, "documents"), length=1024, end_id=2)
    slim = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return genetic_packing.place(slim, room=1024)
