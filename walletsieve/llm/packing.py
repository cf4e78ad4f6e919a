"""Packing documents into fixed-length training sequences by shortest-pack-first over the length histogram.

Documents become token ids with an end mark and are cut at multiples of the
sequence length, which leaves at most one shorter piece each.  Only the
histogram of piece lengths, at most one entry for each length, decides the
packing: lengths are placed longest first, always into the shortest pack.
Packs of equal height are one pattern with a count, so the work does not depend
on the number of documents.  Each placement says which ranks of a length go to
which sequences and at what offset; pieces find theirs by their rank among
pieces of equal length.

Ranks come from counts of bounded groups, so no task sees all pieces of a length
that a third of the documents share.

Defined results: a null or empty text is one piece with the end mark alone;
repeated rows are packed each for itself; other columns are ignored.
"""

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..plans.workspace import stored
from .tokens import ids_of

SEQUENCE = 2048
END = 1
#: Pieces that are ranked in one group, on average.
GROUP = 10_000

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def pieces(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE, end: int = END, keep_ids: bool = False) -> DataFrame:
    """The pieces of each document; ``keep_ids`` adds their token ids as ``ids``."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = ids_of(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = []
                for doc, text in batch.iloc[at : at + 256].itertuples(index=False):
                    ids = np.append(encode(text or ""), end).astype("<u4")
                    for start in range(0, len(ids), sequence):
                        piece = ids[start : start + sequence]
                        rows.append((doc, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)) + ((piece.astype("int32"),) if keep_ids else ()))
                out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", *(["ids"] if keep_ids else [])])
                yield out.astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(cut, PIECES + (", ids array<int>" if keep_ids else ""))


def placements(histogram: dict[int, int], sequence: int = SEQUENCE) -> list[tuple[int, int, int, int, int]]:
    """``length, first rank, number, first sequence, offset`` of every placement of a run of equal pieces."""
    packs: list[tuple[int, int, int]] = []  # height, first sequence, number of sequences
    placed, used = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left and packs and packs[0][0] + length <= sequence:
            height, first, many = heapq.heappop(packs)
            if many > left:
                heapq.heappush(packs, (height, first + left, many - left))
                many = left
            placed.append((length, rank, many, first, height))
            heapq.heappush(packs, (height + length, first, many))
            rank, left = rank + many, left - many
        # a new pack is the shortest until it is full: all but the last take as many as fit
        fit = sequence // length
        for many, pieces_each in ((left // fit, fit), (1, left % fit)):
            if many and pieces_each:
                for i in range(pieces_each):
                    placed.append((length, rank, many, used, i * length))
                    rank += many
                heapq.heappush(packs, (pieces_each * length, used, many))
                used += many
    return placed


def pack(cut: DataFrame, sequence: int = SEQUENCE, group: int = GROUP) -> DataFrame:
    """``cut``, as :func:`pieces` gives it, with the ``sequence_id`` and ``offset`` of each piece."""
    cut = stored(cut, "packing")
    part = F.pmod(F.xxhash64("doc_id", "start"), F.lit(max(1, -(-cut.count() // group))))
    parts = stored(cut.groupBy("length", part.alias("part")).agg(F.count(F.lit(1)).alias("n")), "packing")
    histogram = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = W.partitionBy("length").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    offsets = parts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = W.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32")
    ranked = cut.withColumn("part", part).withColumn("place", F.row_number().over(within) - 1).join(offsets, ["length", "part"])
    runs = cut.sparkSession.createDataFrame(placements(histogram, sequence), "_length long, _rank long, _n long, _first long, offset long")
    rank = F.col("before") + F.col("place")
    found = ranked.join(F.broadcast(runs), (F.col("length") == F.col("_length")) & (rank >= F.col("_rank")) & (rank < F.col("_rank") + F.col("_n")))
    return found.select(*cut.columns, (F.col("_first") + rank - F.col("_rank")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, tokenizer: str, keep_ids: bool = False) -> DataFrame:
    """Every piece of every document with its place in the training sequences; ``keep_ids`` adds its token ids as ``ids``."""
    return pack(pieces(docs, tokenizer, keep_ids=keep_ids))
