"""URL rules checked through cascades of Bloom filters.

A cascade answers exactly whether a key is listed, for all keys that occur in
the corpus. Its first filter holds the listed keys. The second holds the
corpus keys that the first lets through by mistake, the third the listed keys
that the second lets through, and so on until no mistakes are left. Looking a
URL up then needs no join: the filters are constants of the expression, and
their size follows the number of rules, not that of URLs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.common import checkpointed

URL_PARTS = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Level:
    """One Bloom filter of a cascade."""

    seed: int
    bits: int
    hashes: int
    data: bytes = b""

    def positions(self, key: Column) -> Column:
        return F.array(*[F.pmod(F.xxhash64(key, F.lit(self.seed), F.lit(i)), F.lit(self.bits)) for i in range(self.hashes)])

    def holds(self, key: Column) -> Column:
        """Whether the filter lets ``key`` through."""

        def is_set(at: Column) -> Column:
            byte = F.conv(F.hex(F.lit(self.data).substr(F.shiftright(at, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
            return F.getbit(byte, at.bitwiseAND(F.lit(7)).cast("int")) == 1

        return F.forall(self.positions(key), is_set)

    def filled(self, keys: DataFrame) -> Level:
        """The filter with all ``keys`` entered; only its bytes reach the driver."""
        at = keys.select(F.explode(self.positions(F.col("key"))).alias("at"))
        bit = F.call_function("shiftleft", F.lit(1), F.col("at").bitwiseAND(F.lit(7)).cast("int"))
        data = bytearray(-(-self.bits // 8))
        for row in at.groupBy(F.shiftright("at", 3).alias("byte")).agg(F.bit_or(bit).alias("set")).collect():
            data[row["byte"]] = row["set"]
        return Level(self.seed, self.bits, self.hashes, bytes(data))


def build_cascade(listed: DataFrame, corpus: DataFrame) -> list[Level]:
    """Filters that tell listed keys from all others in the corpus.

    Both frames have a column ``key``; null keys are ignored and repeated ones
    count once. The first filter is made fine enough that about as many corpus
    keys slip through as there are listed ones.
    """
    listed = checkpointed(listed.where("key IS NOT NULL").select("key").distinct())
    count, others = listed.count(), corpus.agg(F.approx_count_distinct("key")).first()[0]
    if not count:
        return []
    fine = max(1, math.ceil(math.log2(max(2, others / count))))
    levels, inside, outside = [], listed, None
    while count:
        hashes = 1 if levels else fine
        level = Level(len(levels), max(64, math.ceil(1.45 * hashes * count)), hashes).filled(inside)
        if outside is None:
            wrong = corpus.where(level.holds(F.col("key"))).select("key").distinct().join(listed, "key", "left_anti")
        else:
            wrong = outside.where(level.holds(F.col("key")))
        levels.append(level)
        inside, outside = checkpointed(wrong), inside
        count = inside.count()
    return levels


def is_listed(levels: Sequence[Level], key: Column) -> Column:
    """Exact membership: the first filter that refuses a key decides."""
    answer = F.lit(len(levels) % 2 == 1)
    for level in reversed(levels):
        answer = F.when(level.holds(key), answer).otherwise(level.seed % 2 == 1)
    return answer


def rule_frame(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """A short rule list as a DataFrame of ``host``, ``path`` and ``verdict``."""
    rows = [F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def judge_urls(df: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` has lower-case ``host``, ``path`` and ``verdict`` (``allow`` or
    ``block``). A rule covers its host and all subdomains where the path starts
    with the rule's. The longest rule wins; listed with both verdicts, it
    blocks. URLs without a rule get ``default`` and a null ``rule``. A null URL
    or one without ``://`` has empty host and path. Existing columns of the
    added names are replaced.
    """
    link = F.coalesce(F.col(f"`{url}`"), F.lit(""))
    host = F.translate(F.regexp_extract(link, URL_PARTS, 1), ascii_uppercase, ascii_lowercase)
    parts = {"host": host, "path": F.regexp_extract(link, URL_PARTS, 2)}

    # A rule can only match the key of its own shape: so many host labels and path characters.
    labels = F.size(F.split("host", r"\."))
    shapes = sorted(map(tuple, rules.select(labels, F.length("path")).distinct().collect()))

    def keys(host: Column, path: Column) -> Column:
        return F.array(*[F.concat(F.substring_index(host, ".", -n), F.substring(path, 1, k)) for n, k in shapes]).cast("array<string>")

    corpus = df.select(F.explode(keys(parts["host"], parts["path"])).alias("key"))
    key = F.concat("host", "path").alias("key")
    cascades = {v: build_cascade(rules.where(F.col("verdict") == v).select(key), corpus) for v in ("block", "allow")}
    blocked, allowed = (lambda k, v=v: is_listed(cascades[v], k) for v in ("block", "allow"))

    matches = F.filter(keys(F.col("host"), F.col("path")), lambda k: blocked(k) | allowed(k))
    longest = F.array_max(F.transform(matches, lambda k: F.struct(F.length(k).alias("n"), k.alias("key"))))["key"]
    verdict = F.when(F.col("rule").isNull(), default).when(blocked(F.col("rule")), "block").otherwise("allow")
    return df.drop("rule", "verdict").withColumns(parts).withColumn("rule", longest).withColumn("verdict", verdict)
