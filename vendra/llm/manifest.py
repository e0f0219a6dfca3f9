"""A manifest of a dataset: one digest for all rows, and a proof per row.

Rows are the leaves of a hash tree. Within a group (a source, say) every 16
consecutive nodes are hashed into one of the next level until one is left, and
the groups' digests are hashed into a root in the same way.

A tree is built in aligned blocks of three levels (4,096 nodes), each by one
task; the tops of the blocks are the nodes of the next stage. So a group of any
size is spread over many tasks, and a stage has 4,096 times fewer rows than the
one below. The siblings on the way to the root are then handed down from stage
to stage, one row per block.

Trees are persistent: a changed leaf makes a new version that copies only the
nodes above it and shares all others. The version begins in the leaf's own block
and goes on through the blocks above, wherever its task runs, as their siblings
have come down with the block.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendra.llm.graph import kept
from vendra.llm.order import numbered

FAN = 16
BLOCK = FAN**3

#: For each level from the leaf up, the joined digests of the siblings before and after the node.
PROOF = "array<struct<before:string,after:string>>"

_PROOF = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))

_NODES = "grp string, pos bigint, size bigint, digest string"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


class Tree:
    """The nodes over consecutive leaves, up to one node or, in a block below others, for three levels."""

    def __init__(self, leaves: Sequence[str], inner: bool):
        self.levels = [list(leaves)]
        while len(self.levels) <= 3 if inner else len(self.levels[-1]) > 1:
            below = self.levels[-1]
            self.levels.append([_hash("".join(below[i : i + FAN])) for i in range(0, len(below), FAN)])

    @property
    def top(self) -> str:
        return self.levels[-1][0]

    def siblings(self, leaf: int) -> list[tuple[str, str]]:
        """What stands before and after the nodes above ``leaf`` in their runs, from the leaf up."""
        out = []
        for level in self.levels[:-1]:
            first = leaf - leaf % FAN
            out.append(("".join(level[first:leaf]), "".join(level[leaf + 1 : first + FAN])))
            leaf //= FAN
        return out


def version(leaf: str, siblings: Sequence[tuple[str, str]]) -> list[str]:
    """The nodes that a tree with another leaf does not share with the old one: the leaf and all above it."""
    path = [leaf]
    for before, after in siblings:
        path.append(_hash(before + path[-1] + after))
    return path


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; the row is unchanged if that is the manifest's root."""
    return F.aggregate(proof, leaf, lambda d, p: F.sha2(F.concat(p["before"], d, p["after"]), 256))


def leaf_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of the values with their lengths in bytes, as ``5:value``; a null is ``-``."""
    texts = [c.cast("string") for c in columns]
    parts = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def lower_ascii(text: Column) -> Column:
    """The text with A to Z in lower case and all other characters as they are."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def _block() -> Column:
    return F.floor(F.col("pos") / BLOCK).alias("block")


def _way(above: pa.Table) -> list[tuple[str, str]]:
    """The siblings that came down with a block."""
    return [(x["before"], x["after"]) for x in above["up"][0].as_py()]


def _stages(nodes: DataFrame) -> list[DataFrame]:
    """The given nodes, the tops of their blocks, the tops of those, and so on until each group has one."""

    def top(key: tuple, block: pa.Table) -> pa.Table:
        block = block.sort_by("pos")
        size = block["size"][0].as_py()
        digest = Tree(block["digest"].to_pylist(), size > BLOCK).top
        return pa.table({"grp": [key[0].as_py()], "pos": [key[1].as_py()], "size": [-(-size // BLOCK)], "digest": [digest]})

    stages = [nodes]
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while True:
        stages.append(kept(stages[-1].groupBy("grp", _block()).applyInArrow(top, _NODES)))
        largest = -(-largest // BLOCK)
        if largest <= 1:
            return stages


def _proofs(stages: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The way to the root from each node of the first stage, given that of each group's top: ``grp``, ``pos``, ``up``, ``subroot``."""

    def down(block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("pos")
        up = _way(above)
        tree = Tree(block["digest"].to_pylist(), block["size"][0].as_py() > BLOCK)
        ups = pa.array([tree.siblings(i) + up for i in range(len(block))], _PROOF)
        same = pa.array(above["subroot"].to_pylist() * len(block), pa.string())
        return pa.table([block["grp"], block["pos"], ups, same], ["grp", "pos", "up", "subroot"])

    for nodes in reversed(stages[:-1]):
        blocks = nodes.groupBy("grp", _block()).cogroup(tops.groupBy("grp", "pos"))
        tops = blocks.applyInArrow(down, f"grp string, pos bigint, up {PROOF}, subroot string")
    return tops


def manifest(
    rows: DataFrame,
    columns: Sequence[str],
    id_col: str = "doc_id",
    group_col: str = "source",
    changed: Column | None = None,
) -> DataFrame:
    """The digest of every row, of its group and of the whole dataset, with a proof that ties them together.

    A leaf covers ``columns``, in that order. Leaves are ordered by ``id_col`` in
    their group, and groups by ``group_col`` as text, the null group first.
    Returns ``id_col``, ``leaf``, ``subroot``, ``root``, ``proof`` (see ``fold``)
    and ``version_root``: the root of the version in which the row's leaf is
    ``changed``, a digest worked out from the row, or as it is where that is null.

    Repeated rows and rows with equal ids are leaves of their own, ordered by
    their digests; null ids come first. An empty table gives no rows.
    """
    spark = rows.sparkSession
    group = F.when(F.col(group_col).isNull(), "").otherwise(F.concat(F.lit("="), F.col(group_col).cast("string")))
    digest = leaf_digest([F.col(c) for c in columns]).alias("digest")
    new = F.coalesce(*([] if changed is None else [changed]), digest).alias("new")
    leaves = kept(rows.select(F.col(id_col).alias("id"), group.alias("grp"), digest, new))
    leaves = kept(numbered(leaves, "grp", [F.asc("id"), F.asc("digest")]))
    kind = leaves.schema["id"].dataType.simpleString()

    stages = _stages(leaves.select("grp", "pos", "size", "digest"))
    groups = stages[-1].select(F.lit("").alias("grp"), F.col("grp").alias("name"), "digest")
    groups = kept(numbered(groups, "grp", [F.asc("name")]))
    upper = _stages(groups.select("grp", "pos", "size", "digest"))
    root = upper[-1].first()

    top = spark.createDataFrame([("", 0, [], None)], f"grp string, pos bigint, up {PROOF}, subroot string")
    ways = _proofs(upper, top).select("pos", "up").join(groups, "pos")
    blocks = _proofs(stages[1:], ways.select(F.col("name").alias("grp"), F.lit(0).cast("bigint").alias("pos"), "up", F.col("digest").alias("subroot")))

    def proved(block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("pos")
        up = _way(above)
        tree = Tree(block["digest"].to_pylist(), block["size"][0].as_py() > BLOCK)
        proofs = [tree.siblings(i) + up for i in range(len(block))]
        roots = [version(leaf, proof)[-1] for leaf, proof in zip(block["new"].to_pylist(), proofs, strict=True)]
        same = pa.array(above["subroot"].to_pylist() * len(block), pa.string())
        columns = [block["id"], block["digest"], same, pa.array(proofs, _PROOF), pa.array(roots, pa.string())]
        return pa.table(columns, ["id", "leaf", "subroot", "proof", "version_root"])

    proven = leaves.groupBy("grp", _block()).cogroup(blocks.groupBy("grp", "pos"))
    proven = proven.applyInArrow(proved, f"id {kind}, leaf string, subroot string, proof {PROOF}, version_root string")
    whole = F.lit(root["digest"] if root else None).alias("root")
    return proven.select(F.col("id").alias(id_col), "leaf", "subroot", whole, "proof", "version_root")
