"""A manifest of a dataset as a tree of SHA-256 digests, and checks of single records against it.

Every record becomes a leaf.  The leaves of a language, by ascending document id,
are paired into parents until one digest is left, and the languages' digests are
paired alike up to the root.  A last node without a partner gets a parent of its own.

A parent keeps a copy of its hash state from before each child.  To see whether a
record still belongs to the root, the state before its slot is resumed with the
record's present digest and the siblings to its right, level by level; what stands
to the left is never hashed again.

Spark builds the tree in blocks of neighbouring nodes, at most ``2 ** HEIGHT`` of
them, one tier of blocks upon the other.  On the way back every block learns the
path from its top to the root, one row for each block, and folds its own records.  No task
holds more than a block, however many records a language has.

Defined results: null fields count as absent, and so differ from empty ones.
Records without a language form a tree of their own, the first one; records without
an id come first in theirs, and equal ids are ordered by their leaves.  An empty
table gives an empty result.
"""

from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..plans.workspace import stored

#: Levels that one task builds at a time.
HEIGHT = 12
#: What a leaf covers, in this order.
RECORD = ("doc_id", "source", "lang", "n_chars", "text")

_NODE = "tree string, place long, size long, digest binary"
_STEP = "array<struct<slot:int,children:array<string>>>"
_PATH = f"tree string, place long, subroot string, root string, path {_STEP}"


def leaf(*fields):
    """Digest of a record: every field with its length in bytes, or a dash where it is null."""

    def part(field):
        value = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*map(part, fields)), 256))


class Parent:
    """A node over its children, with the hash states that a changed child resumes."""

    def __init__(self, children: list[bytes]):
        state, self.children, self.states = sha256(), children, []
        for child in children:
            self.states.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def fold(self, slot: int, child: bytes) -> bytes:
        """The digest with ``child`` in ``slot``."""
        state = self.states[slot].copy()
        state.update(child)
        for sibling in self.children[slot + 1 :]:
            state.update(sibling)
        return state.hexdigest().encode()


def levels(nodes: list[bytes], size: int, height: int) -> list[list[Parent]]:
    """The parents over one block, level by level, as far as a tree of ``size`` nodes reaches."""
    found = []
    for _ in range(min(height, (size - 1).bit_length())):
        found.append([Parent(nodes[i : i + 2]) for i in range(0, len(nodes), 2)])
        nodes = [parent.digest for parent in found[-1]]
    return found


def _block(rows: pd.DataFrame, height: int) -> tuple[pd.DataFrame, list[bytes], list[list[Parent]]]:
    rows = rows.sort_values("place", ignore_index=True)
    nodes = [digest.hex().encode() for digest in rows["digest"]]
    return rows, nodes, levels(nodes, int(rows["size"][0]), height)


def _steps(parents: list[list[Parent]], i: int) -> list[tuple[Parent, int]]:
    """Each parent above node ``i`` of a block, and the slot that the path comes through."""
    return [(level[i >> k + 1], i >> k & 1) for k, level in enumerate(parents)]


def _top(rows: pd.DataFrame, height: int) -> pd.DataFrame:
    """The node that a block becomes in the tier above."""
    rows, nodes, parents = _block(rows, height)
    top = parents[-1][0].digest if parents else nodes[0]
    size = (int(rows["size"][0]) - 1 >> height) + 1
    return pd.DataFrame({"tree": [rows["tree"][0]], "place": [int(rows["place"][0]) >> height], "size": [size], "digest": [bytes.fromhex(top.decode())]})


def _paths(rows: pd.DataFrame, above: pd.DataFrame, height: int) -> pd.DataFrame:
    """The path to the root of every node in a block."""
    rows, _, parents = _block(rows, height)
    rest = list(above["path"][0])
    own = [[{"slot": slot, "children": [c.decode() for c in parent.children]} for parent, slot in _steps(parents, i)] for i in range(len(rows))]
    return pd.DataFrame({"tree": rows["tree"], "place": rows["place"], "subroot": above["subroot"][0], "root": above["root"][0], "path": [steps + rest for steps in own]})


def _folded(rows: pd.DataFrame, above: pd.DataFrame, height: int) -> pd.DataFrame:
    """Proof and recomputed root of every record in a block."""
    rows, nodes, parents = _block(rows, height)
    rest = [(Parent([c.encode() for c in step["children"]]), step["slot"]) for step in above["path"][0]]
    proofs, roots = [], []
    for i, (node, presented) in enumerate(zip(nodes, rows["presented"])):
        proof, folded = sha256(), node if presented is None else presented.hex().encode()
        for parent, slot in _steps(parents, i) + rest:
            for k, sibling in enumerate(parent.children):
                if k != slot:
                    proof.update(sibling)
            folded = parent.fold(slot, folded)
        proofs.append(proof.hexdigest())
        roots.append(folded.decode())
    return pd.DataFrame({"doc_id": rows["doc_id"], "leaf": [n.decode() for n in nodes], "subroot": above["subroot"][0], "root": above["root"][0], "proof_sha256": proofs, "folded_root": roots})


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with their place in their tree, from 0, and the tree's size.

    Rows are sorted over all tasks; a tree that fills many of them continues its
    count from one to the next.
    """
    keys = ["tree", *order]
    rows = stored(nodes.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("row", F.monotonically_increasing_id()), "merkle_manifest")
    rows = rows.withColumn("part", F.shiftright("row", 33))
    runs = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = W.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    starts = runs.select("tree", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return rows.join(starts, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _blocks(nodes: DataFrame, height: int):
    return nodes.groupBy("tree", F.shiftright("place", height).alias("block"))


def _tiers(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The nodes over ``nodes``, tier by tier, up to one node for each tree."""
    largest, tiers = nodes.agg(F.max("size")).first()[0] or 0, []
    while not tiers or largest > 1:
        nodes = stored(_blocks(nodes.select("tree", "place", "size", "digest"), height).applyInPandas(lambda rows: _top(rows, height), _NODE), "merkle_manifest")
        largest = (largest - 1 >> height) + 1
        tiers.append(nodes)
    return tiers


def _descend(tiers: list[DataFrame], paths: DataFrame, height: int) -> DataFrame:
    """The paths of the lowest tier's nodes, given those of the highest."""
    for nodes in tiers[-2::-1]:
        blocks = _blocks(nodes, height).cogroup(paths.groupBy("tree", "place"))
        paths = blocks.applyInPandas(lambda rows, above: _paths(rows, above, height), _PATH)
    return paths


def check_records(records: DataFrame, height: int = HEIGHT) -> DataFrame:
    """Every record's leaf, its proof, and the root that follows from the record as it is presented.

    ``records`` has ``doc_id``, ``lang``, ``leaf`` and ``presented``: the digest of
    the record as someone shows it now, or null where it is the same.  A record is genuine
    if ``folded_root`` equals ``root``.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    leaves = _numbered(stored(records.select(tree.alias("tree"), "doc_id", F.col("leaf").alias("digest"), "presented"), "merkle_manifest"), "doc_id", "digest")
    leaves = stored(leaves, "merkle_manifest")
    tiers = _tiers(leaves, height)
    subroots = tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    subroots = stored(_numbered(subroots, "name"), "merkle_manifest")
    upper = _tiers(subroots, height)
    hexed = F.lower(F.hex("digest"))
    root = upper[-1].select("tree", "place", F.lit("").alias("subroot"), hexed.alias("root"), F.array().cast(_STEP).alias("path"))
    paths = _descend([subroots.select("tree", "place", "size", "digest"), *upper], root, height)
    tops = subroots.join(paths, "place").select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), hexed.alias("subroot"), "root", "path")
    result = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    blocks = _blocks(leaves, height).cogroup(_descend(tiers, tops, height).groupBy("tree", "place"))
    return blocks.applyInPandas(lambda rows, above: _folded(rows, above, height), result)


def manifest(docs: DataFrame, height: int = HEIGHT) -> DataFrame:
    """``doc_id, leaf, subroot, root, proof_sha256`` of every document as it stands."""
    records = docs.select("doc_id", "lang", leaf(*map(F.col, RECORD)).alias("leaf"), F.lit(None).cast("binary").alias("presented"))
    return check_records(records, height).drop("folded_root")
