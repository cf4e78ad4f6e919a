"""Near-duplicates by SimHash: every pair of fingerprints within a few bits, found with covering hash tables.

A text's fingerprint has 64 bits, each the majority over the hashes of its
word shingles.  To find all pairs that differ in at most r bits, bit i gets a
non-zero code m(i) of r + 1 bits, and table v compares only the bits whose code
has an odd overlap with v.  For any r differing bits some v overlaps none of
their codes oddly, so the pair agrees in that table: 2^(r+1) - 1 tables miss no
pair, where random tables would miss some.

Equal fingerprints are merged first, so exact copies cost nothing further.
Within a bucket of a table, fingerprints are joined into groups and only one
link for each member leaves the task.  A bucket of over ``BUCKET_LIMIT``
fingerprints is not compared pair by pair: two fingerprints differ in at most
2h bits exactly if some value is within h bits of both, so each of its members
is listed under all such values, and whoever meets there is linked.  These
lists have bounded length, whatever the size of the bucket.

Defined results: null, empty and blank texts have fingerprint zero, linked
like any other; repeated rows are copies of each other; a null id is never the
smallest of its group unless all ids are null; rows that share an id are grouped
by their own texts; other columns are ignored.
"""

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import component_labels
from ..plans.workspace import stored
from .text import free_names

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Distinct fingerprints of a bucket that one task compares with each other.
BUCKET_LIMIT = 4096
SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the lower-cased (A-Z) text's word shingles, each as often as it occurs."""
    words = (text or "").encode(errors="replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends]
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a : b - 1], SEED) for a, b in zip(starts, ends[width - 1 :])], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def table_masks(max_bits: int = MAX_BITS) -> list[int]:
    """The bits that each covering table compares."""
    codes = [1 + i % (2 ** (max_bits + 1) - 1) for i in range(64)]
    return [sum(1 << i for i, m in enumerate(codes) if (m & v).bit_count() % 2) for v in range(1, 2 ** (max_bits + 1))]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def group_links(prints: np.ndarray, ids: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links ``(smallest id, id)`` that connect what is connected by fingerprints within ``max_bits``."""
    links = []
    order = np.argsort(ids)
    left, left_ids = prints[order], ids[order]
    while len(left):
        root, front = left_ids[0], [left[0]]
        left, left_ids = left[1:], left_ids[1:]
        while front and len(left):
            near = np.bitwise_count(left ^ front.pop()) <= max_bits
            if near.any():
                front.extend(left[near])
                links.extend((int(root), int(x)) for x in left_ids[near])
                left, left_ids = left[~near], left_ids[~near]
    return links


def _bucket_links(max_bits: int, limit: int):
    """For rows sorted by bucket: links within each, or the members themselves where there are too many."""

    def run(batches):
        held = None
        crowded = None  # the bucket whose members are handed on

        def handle(rows: pd.DataFrame, last: bool):
            nonlocal held, crowded
            keys = rows[["t", "key"]].to_numpy()
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            starts, ends = np.r_[0, cuts], np.r_[cuts, len(rows)]
            prints, ids = rows["print"].to_numpy().view(np.uint64), rows["id"].to_numpy()
            links, dense = [], []
            for a, b in zip(starts.tolist(), ends.tolist()):
                bucket = (int(keys[a, 0]), int(keys[a, 1]))
                if bucket == crowded or b - a > limit:
                    crowded = bucket
                    dense.append(slice(a, b))
                elif b == len(rows) and not last:
                    held = rows.iloc[a:]
                elif b - a == 2:
                    if (prints[a] ^ prints[a + 1]).item().bit_count() <= max_bits:
                        links.append((min(ids[a], ids[a + 1]), max(ids[a], ids[a + 1])))
                elif b - a > 2:
                    links += group_links(prints[a:b], ids[a:b], max_bits)
            found = pd.DataFrame(links, columns=["a", "b"], dtype="int64").assign(print=pd.NA)
            many = [pd.DataFrame({"a": ids[s], "b": ids[s], "print": prints[s].view(np.int64)}) for s in dense]
            return pd.concat([found.astype({"print": "Int64"}), *(x.astype({"print": "Int64"}) for x in many)])

        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            held = None
            if len(rows):
                yield handle(rows, last=False)
        if held is not None:
            yield handle(held.reset_index(drop=True), last=True)

    return run


def _neighbour_links(dense: DataFrame, max_bits: int) -> DataFrame:
    """Links among ``a, print`` through values within half of ``max_bits`` of both ends; for odd limits one side goes a bit further."""
    half = max_bits // 2
    flips = [0, *(sum(1 << i for i in c) for n in range(1, half + 1) for c in combinations(range(64), n))]
    session = dense.sparkSession
    around = F.broadcast(session.createDataFrame([(_signed(x),) for x in flips], "flip long"))
    if max_bits % 2:
        steps = F.broadcast(session.createDataFrame([(0,), *((_signed(1 << i),) for i in range(64))], "step long"))
        wide = dense.join(steps).select("a", F.col("print").bitwiseXOR(F.col("step")).alias("print"))
        near = dense.join(around).select("a", F.col("print").bitwiseXOR(F.col("flip")).alias("value"), F.lit(True).alias("near"))
        far = wide.join(around).select("a", F.col("print").bitwiseXOR(F.col("flip")).alias("value"), F.lit(False).alias("near"))
        listed = near.union(far).groupBy("value", "a").agg(F.max("near").alias("near"))
        centre = listed.where("near").groupBy("value").agg(F.min("a").alias("b"))
        return listed.join(centre, "value").select("a", "b").where("a != b").distinct()
    listed = dense.join(around).select("a", F.col("print").bitwiseXOR(F.col("flip")).alias("value"))
    return listed.join(listed.groupBy("value").agg(F.min("a").alias("b")), "value").where("a != b").select("a", "b").distinct()


def links(prints: DataFrame, max_bits: int = MAX_BITS, limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links ``a, b`` of ids that connect all fingerprints within ``max_bits``; ``prints`` has distinct ``id, print``."""
    tables = F.array(
        *[F.struct(F.lit(t).alias("t"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("key")) for t, m in enumerate(table_masks(max_bits))]
    )
    compared = (
        prints.select("id", "print", F.inline(tables))
        .repartition("t", "key")
        .sortWithinPartitions("t", "key")
        .mapInPandas(_bucket_links(max_bits, limit), "a long, b long, print long")
    )
    found = stored(compared.distinct(), "simhash")
    crowded = found.where("print is not null").select("a", "print").distinct()
    return found.where("print is null").select("a", "b").union(_neighbour_links(crowded, max_bits))


def _groups(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``doc_id, text_hash, print, root, component_id`` for every row; rows of one group, and no others, share a root."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([_signed(fingerprint(x, shingle_words)) for x in texts], dtype="int64")

    prints = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), hashed("text").alias("print")), "simhash")
    # fingerprints are what is linked, so missing and repeated ids neither break a group nor join two
    different = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "simhash")
    labels = component_labels(links(different.select(F.col("print").alias("id"), "print"), max_bits))
    rooted = different.join(labels, different["print"] == labels["v"], "left").select("print", "first", F.coalesce("label", "print").alias("root"))
    rooted = stored(rooted, "simhash")
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(rooted.select("print", "root").join(firsts, "root"), "print")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, print, component_id`` for every row of ``doc_id, text``; the component id is its smallest ``doc_id``."""
    return _groups(docs, shingle_words, max_bits).select("doc_id", "print", "component_id")


def hex_digits(value):
    """A 64-bit column as 16 lowercase hex digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of every group of near-duplicates, with all its columns: that of the smallest ``doc_id``.

    Where rows share that id, the one with the smallest text hash stays, and of exact repeats any one.
    """
    key, digest, times = free_names(docs, "key", "digest", "times")
    firsts = _groups(docs, shingle_words, max_bits).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    each = firsts.groupBy("root", "doc_id", "text_hash").agg(F.count(F.lit(1)).alias("times"))
    chosen = stored(each.groupBy("root").agg(F.min(F.struct("text_hash", "doc_id", "times")).alias("c")).select(
        F.col("c.doc_id").alias(key), F.col("c.text_hash").alias(digest), F.col("c.times").alias(times)
    ), "simhash")

    def rows(which: DataFrame) -> DataFrame:
        return docs.join(which, docs["doc_id"].eqNullSafe(which[key]) & (F.xxhash64(docs["text"]) == which[digest]))

    # only rows that occur several times need a shuffle of their own
    repeated = rows(chosen.where(F.col(times) > 1)).dropDuplicates([key, digest])
    return rows(chosen.where(F.col(times) == 1)).union(repeated).select(*docs.columns)
