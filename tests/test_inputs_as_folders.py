"""Inputs as a cluster stores them: tables in folders of several files, hot streams, and texts that are empty rather than missing."""

import datetime
import os

from pyspark.sql import functions as F

from walletsieve.operators import sketches
from walletsieve.plans import jobs
from walletsieve.plans.workspace import Stages
from walletsieve.sources import csv_parts
from walletsieve.sources.tables import SCHEMAS
from walletsieve.streaming.history_stream import run_history_stream
from walletsieve.streaming.snapshot_stream import run_snapshot_counts

from .conftest import data_dir


def test_streams_read_tables_stored_as_folders(spark, scratch):
    small = data_dir("sf0.001")
    for name in ("snapshot", "history_items"):
        spark.read.parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/in/{name}.parquet")
    counts = run_snapshot_counts(spark, f"{scratch}/in", f"{scratch}/counts")
    assert counts.agg(F.sum("transactions")).first()[0] == jobs.snapshot_activity(spark, small).agg(F.sum("transactions")).first()[0]
    loaded = run_history_stream(spark, f"{scratch}/in", f"{scratch}/history").history_table()
    assert loaded.count() == jobs.history_load(spark, small).count()


def test_parts_keep_empty_and_missing_texts_apart(spark, scratch):
    at = datetime.datetime(2024, 1, 2, 3, 4, 5)
    rows = [(f"0x{i}", "0xa", "eth", 1.5 + i, ["", None, "x"][i % 3], None, ['{"a": "b, c"}', "", "two\nlines", None][i % 4], None, i, at) for i in range(24)]
    raw = spark.createDataFrame(rows, SCHEMAS["history_items"])
    csv_parts.write_parts(raw, f"{scratch}/parts", rows=5)
    back = csv_parts.read_written_parts(spark, f"{scratch}/parts")
    assert sorted(map(str, back.collect())) == sorted(map(str, raw.collect()))


def test_parts_with_differing_headers_are_found_by_tasks(spark, scratch):
    # made-up parts; folder names hold a blank, a percent sign and a plus
    for i, text in enumerate(['tx_hash,"source"\na,b\n', "source,tx_hash\r\nd,c\r\n", "tx_hash,tx\ne,\"two\nlines\"\n", ""]):
        os.makedirs(f"{scratch}/parts/s= 0%3A+{i}")
        with open(f"{scratch}/parts/s= 0%3A+{i}/p.csv", "w", newline="") as part:
            part.write(text)
    os.makedirs(f"{scratch}/parts/_old")
    with open(f"{scratch}/parts/_old/p.csv", "w") as part:
        part.write("tx_hash\nz\n")
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("headers", "")
    try:
        found = csv_parts.read_parts(spark, f"{scratch}/parts")
        assert tracker.getJobIdsForGroup("headers")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    rows = {(r.tx_hash, r.source, r.tx) for r in found.collect()}
    assert rows == {("a", "b", None), ("c", "d", None), ("e", None, "two\nlines")}


def test_stage_survives_a_half_written_marker(spark, scratch):
    stages = Stages(spark, scratch)
    spark.createDataFrame([], "path string").write.json(stages._marker("load"))
    write = lambda folder: spark.range(3).write.parquet(folder)
    folder = stages.run("load", write)
    assert stages.run("load", write) == folder


def test_estimates_of_small_and_empty_groups(spark):
    items = spark.range(3000 * 15).select(
        (F.col("id") % 3000).cast("string").alias("source"), F.lit("eth").alias("chain_id"), F.col("id").cast("string").alias("wallet")
    )
    wrong = sketches.approx_distinct_wallets(items).where(F.abs(F.col("wallets_approx") - 15) > 0.75)
    assert wrong.count() == 0
    none = sketches.approx_balance_quantiles(spark.createDataFrame([], "balance decimal(18,2)"))
    assert [r.balance for r in none.collect()] == [None] * 3
