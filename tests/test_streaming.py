"""Streaming jobs: restart safety, sinks, running results and merges.

The stream lines below are made up for the test, some damaged on purpose.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
import uuid

import pytest
from pyspark.sql import functions as F

from shoptrail.operators.geo import country_index
from shoptrail.streaming import jobs
from shoptrail.streaming.merge import merge_totals, read_totals
from shoptrail.streaming.source import LINE_SCHEMA, read_line_stream
from tests.test_ranges import _dims

LINES = [
    "Set A,100.0,2018-10-19 23:59:59+0300,TV,10.0.0.0",
    "Set A,100.0,2018-10-19 23:59:59+0300,TV,10.0.0.0",
    "Set B,250.5,2018-10-20 01:30:00+0300,TV,10.0.1.127",
    "Cam ,40.0,2018-9-5 12:00:00+0300,CAMERA,10.0.4.1",
    "Iron 2018-1-5,5.0,2018-10-21 12:00:00+0300,IRON,200.1.255.255",
    "Old,1.0,2018-09-01 12:00:00+0300,TV,10.0.0.1",
    "Bad,x,2018-13-45 12:00:00+0300,tv,::1",
    "",
    "Short,1.0",
]


def _spool(spark, root, wave, lines):
    t0 = dt.datetime(2018, 10, 22, 0, 0)
    rows = [(v, f"feed-{wave}", t0 + dt.timedelta(days=wave, minutes=i)) for i, v in enumerate(lines)]
    spark.createDataFrame(rows, "value string, file_name string, arrival_ts timestamp").coalesce(1).write.parquet(
        os.path.join(root, f"wave={wave}")
    )


def _run_two_waves(spark, tmp_dir, start):
    root = os.path.join(tmp_dir, "spool")
    checkpoint = os.path.join(tmp_dir, "checkpoint")
    _spool(spark, root, 0, LINES[:5])
    jobs.wait(start(read_line_stream(spark, root, 1), checkpoint))
    jobs.wait(start(read_line_stream(spark, root, 1), checkpoint))
    _spool(spark, root, 1, LINES[5:])
    jobs.wait(start(read_line_stream(spark, root, 1), checkpoint))


def test_landing_folder_belongs_to_one_stream(spark, tmp_dir):
    out = os.path.join(tmp_dir, "landing")
    _run_two_waves(spark, tmp_dir, lambda lines, cp: jobs.ingest(lines, out, cp))
    with pytest.raises(ValueError, match="another stream"):
        jobs.ingest(read_line_stream(spark, os.path.join(tmp_dir, "spool")), out, os.path.join(tmp_dir, "new-checkpoint"))


def test_running_counts_survive_restart(spark, tmp_dir):
    out = os.path.join(tmp_dir, "counts")
    _run_two_waves(spark, tmp_dir, lambda lines, cp: jobs.running_category_counts(lines, out, cp))
    got = {r.category: r.c for r in spark.read.parquet(out).collect()}
    assert got == {"TV": 4, "CAMERA": 1, "IRON": 1, "tv": 1, None: 2}


def test_running_top_categories(spark, tmp_dir):
    out = os.path.join(tmp_dir, "top")
    _run_two_waves(spark, tmp_dir, lambda lines, cp: jobs.running_top_categories(lines, out, cp, k=2))
    got = [tuple(r) for r in spark.read.parquet(out).orderBy(F.col("c").desc()).collect()]
    assert got == [("TV", 4), (None, 2)]


def test_validation_split_routes_each_line_once(spark, tmp_dir):
    cats = spark.createDataFrame([("TV",), ("CAMERA",), ("IRON",)], "category string")
    out = os.path.join(tmp_dir, "sinks")
    _run_two_waves(spark, tmp_dir, lambda lines, cp: jobs.split_by_rules(lines, cats, out, cp))
    counts = {r.sink: r.lines for r in jobs.sink_counts(spark, out).collect()}
    assert counts == {"clean": 5, "quarantine": 4}
    clean = sorted(r.value for r in spark.read.text(os.path.join(out, "clean")).collect())
    assert clean == sorted(LINES[:3] + LINES[4:6])


def test_stream_enrichment_keeps_every_line(spark, tmp_dir):
    index = country_index(*_dims(spark))
    out = os.path.join(tmp_dir, "enriched")
    _run_two_waves(spark, tmp_dir, lambda lines, cp: jobs.enrich_stream(lines, index, out, cp))
    rows = spark.read.parquet(out).collect()
    assert len(rows) == len(LINES)
    assert {r.value: r.country for r in rows}[LINES[2]] == "New Bravo"


def test_merge_applies_a_batch_once(spark, tmp_dir):
    table = os.path.join(tmp_dir, "totals")
    b0 = spark.createDataFrame([("2018-10-19", "TV", 2), ("2018-10-20", "TV", 1)], "dt string, category string, c bigint")
    b1 = spark.createDataFrame([("2018-10-20", "TV", 5), ("2018-10-21", "IRON", 1)], "dt string, category string, c bigint")
    merge_totals(spark, table, b0, 0, ["dt", "category"], ["c"])
    merge_totals(spark, table, b1, 1, ["dt", "category"], ["c"])
    merge_totals(spark, table, b1, 1, ["dt", "category"], ["c"])
    got = sorted(tuple(r) for r in read_totals(spark, table, "dt string, category string, c bigint").collect())
    assert got == [("2018-10-19", "TV", 2), ("2018-10-20", "TV", 6), ("2018-10-21", "IRON", 1)]


def test_merge_gathers_each_day_once(spark, tmp_dir):
    from shoptrail.streaming.merge import _merged, stored_schema

    table, keys = os.path.join(tmp_dir, "totals"), ["dt", "category"]
    batch = spark.createDataFrame([("2018-10-20", "TV", 5), ("2018-10-21", "IRON", 1)], "dt string, category string, c bigint")
    merge_totals(spark, table, batch, 0, keys, ["c"])
    merged = _merged(spark, table, batch, 1, keys, ["c"], "dt", stored_schema(batch, keys, ["c"]))
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan
    assert sorted(r["c"] for r in merged.collect()) == [2, 10]


def test_merge_cut_off_while_replacing_days_is_finished_on_replay(spark, tmp_dir):
    import shutil

    from shoptrail.streaming.merge import _merged, stored_schema

    table = os.path.join(tmp_dir, "totals")
    schema = "dt string, category string, c bigint"
    b0 = spark.createDataFrame([("2018-10-19", "TV", 2), ("2018-10-20", "TV", 1)], schema)
    b1 = spark.createDataFrame([("2018-10-20", "TV", 5), ("2018-10-21", "IRON", 1)], schema)
    merge_totals(spark, table, b0, 0, ["dt", "category"], ["c"])
    # Batch 1 stored its merged rows, then stopped after removing one old day.
    staged = _merged(spark, table, b1, 1, ["dt", "category"], ["c"], "dt", stored_schema(b1, ["dt", "category"], ["c"]))
    staged.write.parquet(f"{table}-merge-b{1:09d}")
    shutil.rmtree(os.path.join(table, "dt=2018-10-20"))
    merge_totals(spark, table, b1, 1, ["dt", "category"], ["c"])
    got = sorted(tuple(r) for r in read_totals(spark, table, schema).collect())
    assert got == [("2018-10-19", "TV", 2), ("2018-10-20", "TV", 6), ("2018-10-21", "IRON", 1)]
    # The folder of the interrupted run stays; a merge of its own leaves none.
    assert os.path.exists(f"{table}-merge-b{1:09d}")
    b2 = spark.createDataFrame([("2018-10-21", "IRON", 2)], schema)
    merge_totals(spark, table, b2, 2, ["dt", "category"], ["c"])
    assert not os.path.exists(f"{table}-merge-b{2:09d}")


def test_incremental_counts_equal_counting_at_once(spark, tmp_dir):
    table = os.path.join(tmp_dir, "merged")
    _run_two_waves(spark, tmp_dir, lambda lines, cp: jobs.incremental_category_counts(lines, table, cp))
    got = sorted((tuple(r) for r in read_totals(spark, table, "dt string, category string, c bigint").collect()), key=str)
    assert sum(r[2] for r in got) == len(LINES)
    assert ("2018-10-19", "TV", 2) in got and ("unknown", None, 2) in got


def test_second_stream_adds_to_stored_totals(spark, tmp_dir):
    batch = spark.createDataFrame([("2018-10-01", "A", 2)], "dt string, category string, c bigint")
    for stream in ("one", "two", "two"):
        merge_totals(spark, f"{tmp_dir}/totals", batch, 0, ["dt", "category"], ["c"], stream=stream)
    assert read_totals(spark, f"{tmp_dir}/totals", "dt string, category string, c bigint").first()["c"] == 4


def test_small_files_are_shared_by_all_cores(spark, tmp_dir):
    from shoptrail.streaming.source import sharing_files

    spark.range(500_000).coalesce(1).write.parquet(f"{tmp_dir}/spool")
    tasks = lambda: spark.read.parquet(f"{tmp_dir}/spool").rdd.getNumPartitions()
    alone = tasks()
    with sharing_files(spark):
        assert tasks() > alone
    assert tasks() == alone


def test_merges_use_no_more_partitions_than_cores(spark, tmp_dir, monkeypatch):
    from shoptrail.streaming import merge

    used = []
    monkeypatch.setattr(merge, "merge_totals", lambda session, *_, **__: used.append(session.conf.get("spark.sql.shuffle.partitions")))
    spark.createDataFrame([("a,1.0,2018-09-01 00:00:00+0000,TV,1.1.1.1", "", None)], LINE_SCHEMA).write.parquet(f"{tmp_dir}/spool")
    jobs.wait(jobs.backfill_daily_totals(read_line_stream(spark, f"{tmp_dir}/spool"), f"{tmp_dir}/table", f"{tmp_dir}/checkpoint"))
    assert used == [str(spark.sparkContext.defaultParallelism)]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
