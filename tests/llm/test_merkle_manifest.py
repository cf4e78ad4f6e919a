"""The manifest against a plain recursive tree, with blocks small enough to need several tiers."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from walletsieve.llm import merkle_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest string, place int"


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def _grow(nodes):
    """The root over ``nodes`` and, for each, its siblings on the way there."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            path.extend(nodes[j] for j in (i - i % 2, i - i % 2 + 1) if j != i and j < len(nodes))
        at, nodes = [i // 2 for i in at], [_hash(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def _expected(rows):
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append(row)
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    grown = {}
    for lang in order:
        members = sorted(trees[lang], key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r)))
        grown[lang] = (members, *_grow([_leaf(r) for r in members]))
    root, upper = _grow([grown[lang][1] for lang in order])
    return sorted(
        (str(row[0]), _leaf(row), grown[lang][1], root, _hash(*path, *above))
        for lang, above in zip(order, upper)
        for row, path in zip(grown[lang][0], grown[lang][2])
    )


def _rows(n):
    langs = [None, "", "en", "de", "ü", "en", "en"]
    rows = [(i * 7 % 1000, f"s{i % 3}", langs[i % 7] if i % 5 else "en", i, f"text {i}", "d", i) for i in range(n)]
    # made up: a missing id, a repeated row, a repeated id, fields without a value and a long text
    return rows + [(None, None, "en", None, None, None, None)] * 2 + [(7, "", "en", 1, "", "", 1), (5000, "x", "solo", 9, "é" * 100_000, "", 1)]


@pytest.mark.parametrize("height,n", [(1, 20), (2, 90), (3, 64), (12, 90)])
def test_manifest_equals_a_plain_tree(spark, height, n):
    rows = _rows(n)
    got = merkle_manifest.manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), height)
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256) for r in got.collect()) == _expected(rows)


def test_only_changed_records_miss_the_root(spark):
    docs = spark.createDataFrame(_rows(60), SCHEMA)
    fields = [F.col(c) for c in merkle_manifest.RECORD]
    changed = F.col("place") % 4 == 0
    presented = F.when(changed, merkle_manifest.leaf(*fields[:-1], F.concat("text", F.lit("!"))))
    records = docs.select("doc_id", "lang", merkle_manifest.leaf(*fields).alias("leaf"), presented.alias("presented"))
    found = merkle_manifest.check_records(records, 3).where("folded_root != root")
    assert sorted(r.leaf for r in found.collect()) == sorted(_leaf(r) for r in _rows(60) if r[6] is not None and r[6] % 4 == 0)


def test_one_and_no_document(spark):
    docs = spark.createDataFrame(_rows(1)[:1], SCHEMA)
    row = merkle_manifest.manifest(docs).first()
    assert row.leaf == row.subroot == row.root and row.proof_sha256 == _hash()
    assert merkle_manifest.manifest(docs.where("false")).count() == 0
