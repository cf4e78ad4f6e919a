"""Mixing sources to target weights: how often each document is taken, so that every source meets its word target.

The target of a source over its size is the number of copies each of its
documents should have on average.  The whole part is taken as it is.  The
fractions are rounded by pivotal sampling: two documents with fractional
shares exchange words at random until one of them is taken whole or not at all.
Every exchange keeps the words of the pair and the expected share of each
document, so the source's total stays at its target to within one document.

Pairs meet inside bounded groups of a source; each group leaves at most one
undecided document, and those meet in groups again, until one per source is left,
which is decided by its own random number.  Groups and random numbers depend on
the documents alone, so reruns agree and a lost task repeats its decisions.

Defined results: a null text has size zero and is taken zero times; a null
source comes last; rows that repeat a document (id, source and text) share one
decision; other columns are passed through by :func:`mix`.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..plans.workspace import stored
from .text import free_names, word_count

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix over words of the corpus.
TOTAL = 1.5
MAX_COPIES = 2.0
#: Documents of a source that one task pairs, on average.
GROUP = 4_000


def targets(sizes: DataFrame, weights=WEIGHTS, total=TOTAL, most=MAX_COPIES) -> DataFrame:
    """``source, source_size, target`` from ``source, size``.

    Targets share ``total`` times all words by weight; where one would exceed
    ``most`` times its source, it stops there and the rest is shared again.  In
    the order of size over weight the capped sources come first, so running sums
    give the same level in one pass over the sources (one row each).
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(W.orderBy(F.col("source").isNull(), "source")) - 1
    per = per.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))
    everything = W.partitionBy()
    before = W.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source").rowsBetween(W.unboundedPreceding, -1)
    capped = F.coalesce(F.sum("source_size").over(before), F.lit(0)) * most
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = (F.lit(float(total)) * F.sum("source_size").over(everything) - capped) / open_weight
    levelled = per.withColumn("level", level).withColumn("over", F.col("level") * F.col("weight") > most * F.col("source_size"))
    # the first source that stays below its cap sets the level of all that follow
    settled = levelled.withColumn("level", F.min(F.when(~F.col("over"), F.struct(F.col("source_size") / F.col("weight"), F.col("level").alias("level")))).over(everything)["level"])
    target = F.least(F.lit(float(most)) * F.col("source_size"), F.coalesce(F.col("level") * F.col("weight"), F.lit(float("inf"))))
    return settled.select("source", "source_size", target.alias("target"))


def _random(purpose):
    """A number from 0 to 1 for each document, independent of those for other purposes."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text_hash", F.lit(purpose)), 11) / F.lit(float(1 << 53))


def pair_off(size: np.ndarray, share: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Shares after exchanging words between neighbours until at most one lies strictly between 0 and 1."""
    share = share.tolist()
    words = size.tolist()
    held = -1
    for j, (b, u) in enumerate(zip(words, chance.tolist())):
        if not 0 < share[j] < 1:
            continue
        if held < 0:
            held = j
            continue
        i, a = held, words[held]
        p, q = share[i], share[j]
        fill, empty = (1 - p) * a, q * b  # words that j can give to i
        drain, room = p * a, (1 - q) * b  # words that i can give to j
        up, down = min(fill, empty), min(drain, room)
        if u * (up + down) < down:
            share[i], share[j] = (1.0, q - up / b if fill < empty else 0.0) if fill <= empty else (p + up / a, 0.0)
        else:
            share[i], share[j] = (0.0, q + down / b if drain < room else 1.0) if drain <= room else (p - down / a, 1.0)
        held = i if 0 < share[i] < 1 else j if 0 < share[j] < 1 else -1
    return np.array(share)


def _pair_group(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["place", "doc_id", "text_hash"], ignore_index=True)
    rows["share"] = pair_off(rows["size"].to_numpy() * rows["times"].to_numpy(), rows["share"].to_numpy(), rows["chance"].to_numpy())
    return rows


def copies(docs: DataFrame, weights=WEIGHTS, total=TOTAL, most=MAX_COPIES, group: int = GROUP) -> DataFrame:
    """One row for each distinct ``doc_id, source, text_hash``: ``times`` it occurs, ``size``, ``source_size``, ``target`` and ``copies`` of each."""
    sizes = docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), word_count(F.col("text")).alias("size"))
    sizes = stored(sizes.groupBy("doc_id", "source", "text_hash", "size").agg(F.count(F.lit(1)).alias("times")), "mix")
    wanted = targets(sizes.select("source", (F.col("size") * F.col("times")).alias("size")), weights, total, most)
    groups = max(1, -(-sizes.count() // group))
    mean = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    rows = (
        sizes.join(wanted, sizes["source"].eqNullSafe(wanted["source"])).drop(wanted["source"])
        .withColumn("whole", F.floor(mean))
        .withColumn("share", F.when(F.col("size") > 0, mean - F.floor(mean)).otherwise(0.0))
        .withColumn("place", _random("place"))
        .withColumn("part", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(groups)))
    )
    decided = []
    open_share = (F.col("share") > 0) & (F.col("share") < 1)
    while True:
        # who meets whom must not tell who gives, nor one meeting how the next ends
        rows = rows.withColumn("chance", _random(f"meeting {len(decided)}"))
        rows = stored(rows.groupBy("source", "part").applyInPandas(_pair_group, rows.schema), "mix")
        if groups == 1:
            break
        decided.append(rows.where(~open_share))
        groups = -(-groups // group)
        rows = rows.where(open_share).withColumn("part", F.pmod("part", F.lit(groups)))
    for done in decided:
        rows = rows.union(done)
    taken = F.col("whole") + F.when(_random("last") < F.col("share"), 1).otherwise(0)
    return rows.withColumn("copies", taken.cast("long")).drop("whole", "share", "place", "chance", "part")


def taken_words(docs: DataFrame) -> DataFrame:
    """For each row of ``docs``: its size, its source's size and target, and the words that the mix takes from it."""
    per_row = copies(docs).withColumn("row", F.explode(F.array_repeat(F.lit(0), F.col("times").cast("int"))))
    return per_row.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mix(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with all columns of ``docs``."""
    key, host, digest, times, copy = free_names(docs, "key", "host", "digest", "times", "copy")
    chosen = copies(docs).where("copies > 0").select(
        F.col("doc_id").alias(key), F.col("source").alias(host), F.col("text_hash").alias(digest), F.col("copies").cast("int").alias(times)
    )
    same = docs["doc_id"].eqNullSafe(F.col(key)) & docs["source"].eqNullSafe(F.col(host)) & (F.xxhash64(docs["text"]) == F.col(digest))
    return docs.join(chosen, same).withColumn(copy, F.explode(F.array_repeat(F.lit(0), F.col(times)))).select(*docs.columns)
