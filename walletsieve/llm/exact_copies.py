"""Exact de-duplication that splits off the texts with very many copies.

Texts are equal when they are identical after lower-casing A-Z only.  Every text
becomes its SHA-256 digest, and a Misra-Gries summary of each partition finds the
digests that a large share of all rows have.  Their groups are counted exactly and
broadcast, so these rows, which would fill single tasks, get their result where
they are.  All other digests are grouped by an ordinary shuffle.

A summary keeps ``COUNTERS`` digests and misses at most one row in ``COUNTERS + 1``
of any digest.  The sums of all partitions' counters therefore name every digest
that more than two rows in ``COUNTERS + 1`` have, and no more than ``COUNTERS``
digests pass; that bounds the broadcast at any size of the corpus.

Defined results: a null text counts as empty.  Of equal texts the row with the
largest document id stays, null ids last; rows that repeat id and text are one
document and share the verdict.  An empty table gives an empty result.
"""

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.workspace import stored
from .text import free_names

#: Digests that one summary keeps, and the most that are broadcast.
COUNTERS = 4096


def normal(text):
    """The text that copies share: null as empty, and A-Z lower-cased."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def digest(text):
    return F.unhex(F.sha2(normal(text), 256))


def frequent(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """At most ``counters`` values of the column ``digest``, among them all that over 2 rows in ``counters + 1`` have."""

    def summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, rows = pd.Series(dtype="int64"), 0
        for batch in batches:
            rows += len(batch)
            counts = counts.add(batch["digest"].value_counts(), fill_value=0).astype("int64")
            if len(counts) > counters:
                # as if each of these rows were struck out together with `counters` rows of other digests
                counts = counts - np.partition(counts.to_numpy(), -counters - 1)[-counters - 1]
                counts = counts[counts > 0]
        yield pd.DataFrame({"digest": counts.index.to_numpy(), "n": counts.to_numpy()})
        yield pd.DataFrame({"digest": [None], "n": [rows]})

    found = digests.select("digest").mapInPandas(summaries, "digest binary, n long")
    summed = stored(found.groupBy("digest").agg(F.sum("n").alias("n")), "exact_copies")
    rows = summed.where("digest is null").first()
    least = rows["n"] / (counters + 1) if rows else 0
    return summed.where(F.col("digest").isNotNull() & (F.col("n") > least)).select("digest")


def groups(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """``doc_id, digest, keep_id, group_size, kept`` for every row of ``docs``."""
    rows = stored(docs.select("doc_id", digest(F.col("text")).alias("digest")), "exact_copies")
    summary = [F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    # no more than `counters` rows, whatever the size of the corpus
    winners = stored(rows.join(F.broadcast(frequent(rows, counters)), "digest").groupBy("digest").agg(*summary), "exact_copies")
    heavy = rows.join(F.broadcast(winners), "digest")
    others = rows.join(F.broadcast(winners), "digest", "left_anti")
    rest = others.join(others.groupBy("digest").agg(*summary), "digest")
    found = heavy.unionByName(rest)
    return found.select("doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))


def drop_copies(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept."""
    key, kept_key = free_names(docs, "key", "kept_key")
    # digest and id as one value, so that the rows which the join lays out need no second shuffle to lose repeated ones
    place = lambda code: F.concat(code, F.encode(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "utf-8"))
    kept = groups(docs, counters).where("kept").select(place(F.col("digest")).alias(kept_key))
    keyed = docs.withColumn(key, place(digest(F.col("text"))))
    return keyed.join(kept, F.col(key) == F.col(kept_key), "left_semi").dropDuplicates([key]).select(*docs.columns)


# DuckDB statement of the same groups.
EXACT_COPIES_SQL = """
WITH texts AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
  FROM documents
),
sized AS (SELECT text_sha256, max(doc_id) AS keep_id, count(*) AS group_size FROM texts GROUP BY text_sha256)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM texts JOIN sized USING (text_sha256)"""
