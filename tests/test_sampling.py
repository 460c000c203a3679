"""The seeded purchase sampler. Catalogue and blocks are made up for the test."""

from __future__ import annotations

import ipaddress

from shoptrail.operators import quality
from shoptrail.operators.sampling import sample_purchases


def _dims(spark):
    products = spark.createDataFrame(
        [("Set A", "TV", 100.0), ("Set A", "TV", 100.0), ("Cam ", "CAMERA", 40.0), ("Iron X", "IRON", 199990.0)],
        "product_name string, category string, price float",
    )
    blocks = spark.createDataFrame(
        [("10.0.0.0/24",), ("10.0.1.0/30",), ("10.0.2.0/31",), ("10.0.3.7/32",), ("200.0.0.0/15",)], "network string"
    )
    return products, blocks


def test_size_determinism_and_validity(spark):
    products, blocks = _dims(spark)
    a = sample_purchases(spark, products, blocks, n=3000, seed=7, num_partitions=3)
    b = sample_purchases(spark, products, blocks, n=3000, seed=7, num_partitions=11)
    rows_a = sorted(tuple(r) for r in a.collect())
    assert len(rows_a) == 3000
    assert rows_a == sorted(tuple(r) for r in b.collect())
    assert rows_a != sorted(tuple(r) for r in sample_purchases(spark, products, blocks, n=3000, seed=8).collect())
    for r in rows_a:
        ip = ipaddress.IPv4Address(r[4])
        net = next(n for n in map(ipaddress.IPv4Network, ["10.0.0.0/24", "10.0.1.0/30", "200.0.0.0/15"]) if ip in n)
        assert ip not in (net.network_address, net.broadcast_address)
    lines = a.select(a.line.alias("value"))
    flagged = quality.validate_lines(lines, products)
    assert flagged.where("NOT valid").count() == 0


def test_draws_cover_every_product(spark):
    products, blocks = _dims(spark)
    counts = {r[0]: r[1] for r in sample_purchases(spark, products, blocks, n=4000).groupBy("product_name").count().collect()}
    # The repeated catalogue row is drawn about twice as often.
    assert set(counts) == {"Set A", "Cam ", "Iron X"}
    assert 1.6 < counts["Set A"] / counts["Cam "] < 2.4


def test_numbering_is_consecutive_in_order_across_partitions(spark):
    from shoptrail.operators.sampling import _numbered

    rows = [(i % 97, f"k{i % 13}") for i in range(2000)] + [(5, "k5")] * 30
    df = spark.createDataFrame(rows, "a int, b string").repartition(7)
    got = [(r.a, r.b, r.n) for r in _numbered(df, ["a", "b"], "n").collect()]
    assert sorted(n for _, _, n in got) == list(range(len(rows)))
    in_order = [(a, b) for a, b, _ in sorted(got, key=lambda t: t[2])]
    assert in_order == sorted((a, b) for a, b in rows)
