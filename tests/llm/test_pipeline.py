"""The whole corpus pipeline on ordinary, odd and empty tables."""

import pytest

import corpus_pipeline
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pieces_fill_their_sequences(spark, folder):
    docs = spark.read.parquet(f"{data_dir(folder)}/documents.parquet")
    rows = corpus_pipeline.run(spark, data_dir(folder)).collect()
    assert 0 < len({r.doc_id for r in rows}) <= docs.count()
    used = {}
    for r in rows:
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in used.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 2048


def test_no_documents(spark, scratch):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    docs.where("false").write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
