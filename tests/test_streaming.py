"""Streams give the batch results whatever the batch sizes, across a stop and restart."""

import os
import time

import pyarrow.parquet as pq

from walletsieve.operators import history, reports, screening
from walletsieve.operators.upserts import ItemTable
from walletsieve.streaming.history_stream import run_history_stream
from walletsieve.streaming.snapshot_stream import run_snapshot_counts

from .compare import assert_same
from .conftest import data_dir


def _split(src: str, name: str, out: str, parts: int, first: int):
    """Write table ``name`` of ``src`` as ``parts`` files in row order; put the first ``first`` in ``out``."""
    table = pq.read_table(os.path.join(src, f"{name}.parquet"))
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(out, f"{name}_{i:03d}.parquet")
        files.append((path, table.slice(i * step, step)))
    for path, piece in files[:first]:
        pq.write_table(piece, path)
        time.sleep(0.05)
    return files[first:]


def _add(rest):
    for path, piece in rest:
        pq.write_table(piece, path)
        time.sleep(0.05)


def test_history_stream_restart_matches_batch_load(spark, scratch):
    src = data_dir("odd")
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    rest = _split(src, "history_items", inbox, parts=5, first=2)
    state = os.path.join(scratch, "state")
    run_history_stream(spark, inbox, state, wallet_counts=True, daily=True, files_per_batch=1)
    _add(rest)
    loader = run_history_stream(spark, inbox, state, wallet_counts=True, daily=True, files_per_batch=1)
    assert_same(loader.history_table(), src, history.HISTORY_LOAD_SQL)
    assert_same(loader.wallet_counts(), src, screening.STREAM_WALLET_COUNTS_SQL)
    assert_same(loader.daily_activity(), src, reports.DAILY_ACTIVITY_SQL)
    latest = {}
    for r in loader.wallet_updates().orderBy("batch").collect():
        latest[r.wallet] = (r.interactions, r.actions)
    assert {w: v for w, v in latest.items() if v[0]} == {r.wallet: (r.interactions, r.actions) for r in loader.wallet_counts().collect()}


def test_snapshot_stream_restart(spark, scratch):
    src = data_dir("odd")
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    rest = _split(src, "snapshot", inbox, parts=4, first=1)
    state = os.path.join(scratch, "state")
    run_snapshot_counts(spark, inbox, state, files_per_batch=1)
    _add(rest)
    assert_same(run_snapshot_counts(spark, inbox, state, files_per_batch=1), src, screening.SNAPSHOT_COUNTS_SQL)


def test_small_files_share_a_batch(spark, scratch):
    src = data_dir("odd")
    for name in ("history_items", "snapshot"):
        _split(src, name, scratch, parts=6, first=6)
    loader = run_history_stream(spark, scratch, os.path.join(scratch, "history"), daily=True)
    assert len(loader.items.batches()) == 1
    assert_same(loader.daily_activity(), src, reports.DAILY_ACTIVITY_SQL)
    assert_same(run_snapshot_counts(spark, scratch, os.path.join(scratch, "counts")), src, screening.SNAPSHOT_COUNTS_SQL)
    assert len(os.listdir(os.path.join(scratch, "counts", "_checkpoint", "commits"))) == 2  # one batch and its checksum


def test_batches_are_logged_without_python_workers(spark, scratch, monkeypatch):
    table = ItemTable(spark, f"{scratch}/table")
    rows = spark.range(3)
    monkeypatch.setattr(type(spark), "createDataFrame", None)
    table.append(rows, "first")
    table.append(rows, "first")
    assert table.batches() == {"first"} and table.read().count() == 3
