"""Stable placement of documents on shards through a lookup table that shards fill in turns.

Each shard has its own preference order over the slots of a prime-sized table,
an offset and a step derived from its name.  Shards take turns and claim the
next free slot they prefer until the table is full, so every shard holds the
same number of slots to within one, and adding or removing a shard moves few
documents between the others.  A document's key hashes to a slot; the table
has a fixed size and is broadcast, so placing a document takes constant time and
no shuffle.

Defined results: a null key has a fixed slot; equal keys share a shard; other
columns are kept, except that ``slot`` and ``shard`` are replaced.
"""

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Number of slots, a prime well above 100 times the usual number of shards.
SLOTS = 65537


def lookup_table(shards: list[str], slots: int = SLOTS) -> np.ndarray:
    """Index of the shard that holds each slot; ``slots`` must be a prime no smaller than the number of shards."""
    names = sorted(set(shards))
    if not names or len(names) > slots:
        raise ValueError(f"{len(names)} shards for {slots} slots")
    offset = [xxhash.xxh64_intdigest(n, 0) % slots for n in names]
    step = [xxhash.xxh64_intdigest(n, 1) % (slots - 1) + 1 for n in names]
    table = np.full(slots, -1, np.int32)
    held = table.tolist()
    free = slots
    while free:
        for i in range(min(len(names), free)):
            while held[offset[i]] >= 0:
                offset[i] = (offset[i] + step[i]) % slots
            held[offset[i]] = i
            free -= 1
    return np.array(held, np.int32)


def place(docs: DataFrame, shards: list[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """``docs`` with the ``slot`` of each row's key and the ``shard`` that holds it."""
    names = sorted(set(shards))
    table = docs.sparkSession.createDataFrame(
        [(slot, names[i]) for slot, i in enumerate(lookup_table(names, slots).tolist())], "slot long, shard string"
    )
    slotted = docs.drop("shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots).cast("long")))
    return slotted.join(F.broadcast(table), "slot").select(*[c for c in docs.columns if c not in ("slot", "shard")], "slot", "shard")


def write_shards(docs: DataFrame, path: str, shards: list[str], key: str = "doc_id") -> DataFrame:
    """Write whole ``docs`` as one folder for each shard, and return them read back.

    Adaptive execution splits the files of large shards, and of one that a hot key
    fills, by volume.
    """
    placed = place(docs, shards, key)
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(placed.schema).parquet(path)
