"""Exact copies against DuckDB over the tables and against plain counting on small rows."""

import random
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of
from tests.conftest import data_dir
from walletsieve.llm import exact_copies
from walletsieve.llm.queries import exact_copy_groups

SCHEMA = "doc_id long, text string, digest string, kept int, key string"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_groups_equal_sql(spark, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_dir(folder)}/documents.parquet')")
    want = con.sql(exact_copies.EXACT_COPIES_SQL)
    got = exact_copy_groups(spark, data_dir(folder))
    assert got.columns == want.columns
    assert rows_of(map(tuple, got.collect())) == rows_of(want.fetchall())


def test_every_frequent_value_is_found_and_no_more_than_the_bound(spark):
    rnd = random.Random(2)
    values = [b"hot"] * 900 + [b"warm"] * 500 + [str(rnd.randint(0, 3000)).encode() for _ in range(4000)]
    rnd.shuffle(values)
    rows = spark.createDataFrame([(v,) for v in values], "digest binary").repartition(7)
    for counters in (5, 20, 200):
        found = {bytes(r.digest) for r in exact_copies.frequent(rows, counters).collect()}
        must = {v for v, n in Counter(values).items() if n > 2 * len(values) / (counters + 1)}
        assert must <= found and len(found) <= counters


@pytest.mark.parametrize("counters", [1, 3, 4096])
def test_one_row_of_each_group_stays(spark, counters):
    texts = ["Same TEXT", "same text", "SAME text", "ÄB", "äb", "", None, "\n", "word " * 50_000, "word " * 50_000]
    rows = [(i, t, "x", 1, None) for i, t in enumerate(texts)] + [(None, "same text", "y", 2, None), (None, "lost id", "y", 2, None)] + [(20, "twice", "z", 3, "k")] * 2
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = exact_copies.drop_copies(docs, counters)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(["2", "3", "4", "6", "7", "9", "None", "20"])
    sizes = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_copies.groups(docs, counters).collect() if r.doc_id is not None}
    assert sizes[0] == (2, 4, False) and sizes[5] == (6, 2, False) and sizes[20] == (20, 2, True)


def test_an_empty_table_gives_an_empty_result(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_copies.groups(docs).count() == exact_copies.drop_copies(docs).count() == 0


def test_hot_groups_are_not_shuffled(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("text"))
    plan = exact_copies.groups(docs, 10)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
