"""Range index, country lookup and block checks on small hand-written blocks.

The locations, blocks and addresses below are made up for the test.
"""

from __future__ import annotations

import ipaddress
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoptrail.operators.checks import DataCheckError
from shoptrail.operators.geo import country_index, enrich_country
from shoptrail.operators.ranges import build_range_index, coalesce_ranges, lookup, overlapping_pairs, with_prefix
from shoptrail.operators.udf import register_find_country

LOCATIONS = [
    (1, "Alpha", "Europe"),
    (2, "New Bravo", "North America"),
    (3, "", "Asia"),
    (4, None, "Europe"),
    (5, "Charlie, Écho", "South America"),
    (900, "Decoy", "Africa"),
]

# network, geoname_id (points at the decoy), registered id
BLOCKS = [
    ("10.0.0.0/24", 900, 1),
    ("10.0.1.0/25", 900, 2),
    ("10.0.2.0/24", 900, None),
    ("10.0.3.7/32", 900, 1),
    ("10.0.4.0/24", 900, 3),
    ("10.0.5.0/24", 900, 4),
    ("10.0.6.0/24", 900, 99),
    ("200.0.0.0/15", 900, 5),
]

LOOKUPS = {
    "10.0.0.0": "Alpha",
    "10.0.0.255": "Alpha",
    "10.0.1.127": "New Bravo",
    "10.0.1.128": None,
    "10.0.2.1": None,
    "10.0.3.7": "Alpha",
    "10.0.4.1": "",
    "10.0.5.1": "",
    "10.0.6.1": None,
    "200.1.255.255": "Charlie, Écho",
    "010.000.000.001": "Alpha",
    "0.0.0.0": None,
    "255.255.255.255": None,
    "10.0.0": None,
    "10.0.0.256": None,
    "::1": None,
    None: None,
}


def _dims(spark, blocks=BLOCKS):
    locs = spark.createDataFrame(LOCATIONS, "country_id bigint, country_name string, continent_name string")
    blks = spark.createDataFrame(
        [(n, g, r, None, 0, 0) for n, g, r in blocks],
        "network string, geoname_id bigint, registered_country_geoname_id bigint, "
        "represented_country_geoname_id bigint, is_anonymous_proxy int, is_satellite_provider int",
    )
    return blks, locs


def _facts(spark, addresses):
    return spark.createDataFrame([(a,) for a in addresses], "ip_address string")


@pytest.mark.parametrize("bits", [8, 16, 24])
def test_lookup_cases(spark, bits):
    blocks, locations = _dims(spark)
    index = country_index(blocks, locations, bucket_bits=bits)
    out = enrich_country(_facts(spark, list(LOOKUPS)), index).collect()
    assert len(out) == len(LOOKUPS)
    assert {r.ip_address: r.country for r in out} == LOOKUPS


def test_location_id_column_is_a_choice(spark):
    blocks, locations = _dims(spark)
    index = country_index(blocks, locations, id_col="geoname_id")
    out = enrich_country(_facts(spark, ["10.0.0.1", "10.0.2.1"]), index).collect()
    assert {r.country for r in out} == {"Decoy"}


def test_repeated_rows_are_kept(spark):
    blocks, locations = _dims(spark)
    index = country_index(blocks, locations)
    facts = _facts(spark, ["10.0.0.1"] * 5 + [None] * 3)
    assert enrich_country(facts, index).count() == 8


def test_overlapping_blocks_fail(spark):
    blocks, locations = _dims(spark, BLOCKS + [("10.0.0.128/25", 1, 1)])
    with pytest.raises(DataCheckError):
        country_index(blocks, locations)


def test_repeated_location_id_fails(spark):
    blocks, _ = _dims(spark)
    locs = spark.createDataFrame(LOCATIONS + [(1, "Again", "Europe")], "country_id bigint, country_name string, continent_name string")
    with pytest.raises(DataCheckError):
        country_index(blocks, locs)


def test_lookup_plan_is_an_equi_join_without_python(spark):
    blocks, locations = _dims(spark)
    index = country_index(blocks, locations)
    plan = enrich_country(_facts(spark, ["10.0.0.1"]), index)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
    assert "BroadcastHashJoin" in plan


def test_address_is_parsed_once(spark, tmp_dir):
    blocks, locations = _dims(spark)
    _facts(spark, ["10.0.0.1", "1.2.3.4"]).write.parquet(tmp_dir + "/f")
    facts = spark.read.parquet(tmp_dir + "/f")
    index = country_index(blocks, locations).where(F.col("country").isNotNull())
    plan = lookup(facts, index, how="inner")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE(ip_address") == 1


def _random_blocks(rng, n):
    """Disjoint random CIDR blocks with random ids (some NULL)."""
    taken, out = [], []
    while len(out) < n:
        p = rng.randint(12, 32)
        start = rng.randrange(0, 2**32) >> (32 - p) << (32 - p)
        end = start + 2 ** (32 - p) - 1
        if any(not (end < s or start > e) for s, e in taken):
            continue
        taken.append((start, end))
        out.append((f"{ipaddress.IPv4Address(start)}/{p}", 1, rng.choice([1, 2, 3, 5, None])))
    return out, taken


@settings(max_examples=6, deadline=None)
@given(st.integers(0, 10_000), st.sampled_from([4, 12, 16, 20]))
def test_join_agrees_with_function_and_brute_force(spark, seed, bits):
    rng = random.Random(seed)
    blocks_rows, spans = _random_blocks(rng, 25)
    blocks, locations = _dims(spark, blocks_rows)
    addrs = []
    for s, e in spans:
        addrs += [str(ipaddress.IPv4Address(s)), str(ipaddress.IPv4Address(e)), str(ipaddress.IPv4Address(rng.randint(s, e)))]
    addrs += [str(ipaddress.IPv4Address(rng.randrange(0, 2**32))) for _ in range(20)] + ["bad", None]
    index = country_index(blocks, locations, bucket_bits=bits)
    joined = {r.ip_address: r.country for r in enrich_country(_facts(spark, addrs), index).collect()}
    names = {1: "Alpha", 2: "New Bravo", 3: "", 5: "Charlie, Écho"}
    for a in addrs:
        want = None
        if a not in (None, "bad"):
            n = int(ipaddress.IPv4Address(a))
            for (s, e), (_, _, rid) in zip(spans, blocks_rows):
                if s <= n <= e and rid is not None:
                    want = names.get(rid)
        assert joined[a] == want, a
    register_find_country(spark, index.table.select("ip_start", "ip_end", "country").distinct(), "findCountryTest")
    _facts(spark, addrs).createOrReplaceTempView("addrs_for_test")
    via_sql = {r[0]: r[1] for r in spark.sql("SELECT ip_address, findCountryTest(ip_address) FROM addrs_for_test").collect()}
    assert via_sql == joined


def test_function_on_literal(spark):
    blocks, locations = _dims(spark)
    index = country_index(blocks, locations)
    register_find_country(spark, index.table.select("ip_start", "ip_end", "country").distinct(), "findCountryLit")
    assert spark.sql("SELECT findCountryLit('10.0.0.5'), findCountryLit(NULL)").first() == ("Alpha", None)


def test_function_reads_addresses_like_the_join(spark):
    blocks, locations = _dims(spark)
    index = country_index(blocks, locations)
    register_find_country(spark, index.table.select("ip_start", "ip_end", "country").distinct(), "findCountryOdd")
    odd = list(LOOKUPS) + [
        "10.0.0.5\n",
        " 10.0.0.5",
        "10.0.0.5 ",
        "+10.0.0.5",
        "10.0.0.5.1",
        "0010.0.0.5",
        "99999999999999999999.0.0.5",
        "10..0.5",
        "",
    ]
    joined = {r.ip_address: r.country for r in enrich_country(_facts(spark, odd), index).collect()}
    _facts(spark, odd).createOrReplaceTempView("odd_addrs_for_test")
    via_sql = {r[0]: r[1] for r in spark.sql("SELECT ip_address, findCountryOdd(ip_address) FROM odd_addrs_for_test").collect()}
    assert via_sql == joined
    assert via_sql["0010.0.0.5"] == "Alpha" and via_sql["10.0.0.5\n"] is None


def test_overlapping_pairs_against_brute_force(spark):
    rng = random.Random(7)
    nets = set()
    while len(nets) < 60:
        p = rng.randint(20, 28)
        n = rng.randrange(0, 2**12) << 20 | rng.randrange(0, 2**20)
        nets.add(f"{ipaddress.IPv4Address(n)}/{p}")
    nets = sorted(nets) + ["10.1.2.3/24", "10.1.2.0/24"]
    df = spark.createDataFrame([(n,) for n in nets], "network string")
    got = {tuple(r) for r in overlapping_pairs(with_prefix(df)).collect()}
    want = set()
    spans = {n: ipaddress.IPv4Network(n, strict=False) for n in nets}
    for i, a in enumerate(nets):
        for b in nets[i + 1 :]:
            x, y = spans[a], spans[b]
            lo = max(int(x.network_address), int(y.network_address))
            hi = min(int(x.broadcast_address), int(y.broadcast_address))
            if lo <= hi:
                first, second = sorted([a, b], key=lambda t: (int(spans[t].network_address), t))
                want.add((first, second, lo, hi))
    assert got == want
    assert ("10.1.2.0/24", "10.1.2.3/24", int(ipaddress.IPv4Address("10.1.2.0")), int(ipaddress.IPv4Address("10.1.2.255"))) in got


def test_coalesce_ranges_against_brute_force(spark):
    rows = [(0, 9, 1), (10, 19, 1), (20, 29, 2), (30, 39, 1), (40, 49, 1), (60, 69, 1), (70, 79, None)]
    df = spark.createDataFrame(rows, "ip_start bigint, ip_end bigint, country_id bigint")
    got = sorted(tuple(r) for r in coalesce_ranges(df).collect())
    assert got == [(0, 19, 1, 2), (20, 29, 2, 1), (30, 49, 1, 2), (60, 69, 1, 1), (70, 79, None, 1)]


def _coalesce_brute_force(rows):
    merged = []
    for start, end, cid in sorted(rows):
        if merged and merged[-1][1] + 1 == start and merged[-1][2] == cid:
            merged[-1] = (merged[-1][0], end, cid, merged[-1][3] + 1)
        else:
            merged.append((start, end, cid, 1))
    return sorted(merged, key=lambda t: t[0])


def test_coalesce_ranges_with_a_hot_country_across_buckets(spark):
    import random

    rng = random.Random(7)
    rows, at = [], 0
    # One country holds most ranges; runs cross bucket edges and long gaps.
    while at < 2**20 and len(rows) < 3000:
        at += rng.choice([0, 0, 0, 1, 17, 5000, 70000])
        width = rng.choice([1, 16, 256, 4096, 65536])
        cid = rng.choice([1, 1, 1, 1, 2, 3, None])
        rows.append((at, at + width - 1, cid))
        at += width
    df = spark.createDataFrame(rows, "ip_start bigint, ip_end bigint, country_id bigint")
    want = _coalesce_brute_force(rows)
    for bits in (16, 24):
        got = sorted((tuple(r) for r in coalesce_ranges(df, bucket_bits=bits).collect()), key=lambda t: t[0])
        assert got == want


def test_index_is_broadcast_only_under_its_bound(spark):
    blocks, locations = _dims(spark)
    from shoptrail.operators.ranges import block_ranges, country_ranges
    from shoptrail.sources.geo import read_blocks, read_locations

    ranges = country_ranges(block_ranges(read_blocks(blocks)), read_locations(locations))
    small = build_range_index(ranges, ["country"])
    tiny = build_range_index(ranges, ["country"], max_broadcast_bytes=10)
    assert small.broadcast and not tiny.broadcast
    facts = _facts(spark, list(LOOKUPS))

    def hinted(index):
        return "strategy=broadcast" in lookup(facts, index)._jdf.queryExecution().optimizedPlan().toString()

    assert hinted(small) and not hinted(tiny)
    assert {r.ip_address: r.country for r in lookup(facts, tiny).collect()} == LOOKUPS


def test_replaced_blocks_are_read_again(spark, tmp_dir):
    _, locations = _dims(spark)
    ids = [r.country_id for r in locations.where("country_name <> ''").orderBy("country_id").limit(2).collect()]
    path, facts = f"{tmp_dir}/blocks.parquet", spark.createDataFrame([("10.0.0.1",)], "ip_address string")

    def country_after(networks):
        rows = [(n, i, i, None, 0, 0) for n, i in networks]
        kinds = "network string, geoname_id bigint, registered_country_geoname_id bigint, represented_country_geoname_id bigint, is_anonymous_proxy int, is_satellite_provider int"
        spark.createDataFrame(rows, kinds).coalesce(1).write.mode("overwrite").parquet(path)
        return enrich_country(facts, country_index(spark.read.parquet(path), locations)).first().country

    first = country_after([("10.0.0.0/24", ids[0])])
    assert first is not None and country_after([("10.0.0.0/24", ids[1])]) not in (None, first)
    with pytest.raises(DataCheckError):
        country_after([("10.0.0.0/24", ids[0]), ("10.0.0.0/16", ids[1])])
