"""A Merkle manifest: one hash for a whole dataset, and a short proof for every row.

Rows of one group (a source) are the leaves of a tree, in order; the roots of
all groups are the leaves of a last tree.  Leaves are dealt to aligned blocks,
and one task hashes each block.  The blocks then learn what lies above them by
a butterfly exchange: in every round, blocks whose subtrees are siblings swap
the roots of these subtrees, and each block hashes their parent for itself.
After the last round every block knows all siblings on its way to the root, so
no pass leads back down the tree.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from fleetlake.sources.staging import stage

FANOUT = 3
#: A block holds the leaves of so many whole levels: 3 ** 8 = 6561 leaves.
BLOCK_LEVELS = 8

LEVELS = "array<struct<before: string, after: string>>"


def row_digest(columns: dict[str, Column]) -> Column:
    """SHA-256 of some columns: each as its length in bytes, a colon and its text, or ``-`` for NULL."""
    texts = [c.cast("string") for c in columns.values()]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def fold_proof(digest: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(proof, digest, lambda at, level: F.sha2(F.concat(level["before"], at, level["after"]), 256))


def _parent(children: list[str]) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def block_levels(leaves: list[str], fanout: int, levels: int) -> list[list[str]]:
    """The nodes of a block, level by level from its leaves to its root.

    A block of a larger tree has all ``levels`` above its leaves, however few
    they are; a block that is the whole tree ends (``levels = 0``) at one node.
    """
    nodes = [leaves]
    while len(nodes[-1]) > 1 or len(nodes) <= levels:
        last = nodes[-1]
        nodes.append([_parent(last[i:i + fanout]) for i in range(0, len(last), fanout)])
    return nodes


def _number(leaves: DataFrame) -> DataFrame:
    """Add each leaf's ``place`` in its tree, from 0, and the ``size`` of the tree.

    Leaves are sorted over all tasks; a tree's places then follow from the
    number of its leaves in each task, so a large tree is never in one task.
    """
    ordered = stage(leaves.repartitionByRange("tree", "rank", "digest", "tie").sortWithinPartitions("tree", "rank", "digest", "tie")
                    .withColumn("line", F.monotonically_increasing_id()), "sorted-leaves")
    part = F.shiftright("line", 33).alias("part")
    counts = ordered.groupBy("tree", part).agg(F.min("line").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")
    counts = stage(counts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size")), "leaf-counts")
    return (ordered.withColumn("part", part).join(counts, ["tree", "part"])
            .withColumn("place", F.col("line") + F.col("shift")).drop("part", "line", "shift", "tie", "rank"))


def _swap(blocks: DataFrame, fanout: int, unit: int) -> DataFrame:
    """One round: blocks get the roots of the sibling subtrees of ``unit`` blocks, and hash their parent.

    A block hears from the block at its own place in each sibling subtree.  If
    the last subtree is smaller, its blocks take turns, so that none has to
    answer everybody.
    """
    block, total = F.col("block"), F.col("blocks")
    digit = F.floor(block / unit) % fanout
    start = block - block % unit
    held = F.least(F.lit(unit), total - start)  # blocks of the own subtree
    parent = start - digit * unit
    own = blocks.select("tree", "blocks", block.alias("to"), digit.alias("digit"), "root", "proof")
    sent = (blocks.withColumn("sibling", F.explode(F.array(*[F.lit(i).cast("long") for i in range(fanout)])))
            .where(F.col("sibling") != digit)
            .withColumn("from", parent + F.col("sibling") * unit + (block - start))
            .withColumn("until", F.least(parent + (F.col("sibling") + 1) * unit, total) - 1)
            .where(F.col("from") <= F.col("until"))
            .select("tree", "blocks", F.explode(F.sequence("from", "until", held)).alias("to"), digit.alias("digit"), "root",
                    F.lit(None).cast(LEVELS).alias("proof")))
    met = own.unionAll(sent).groupBy("tree", "to").agg(
        F.first("blocks").alias("blocks"), F.first("proof", ignorenulls=True).alias("proof"),
        F.array_sort(F.collect_list(F.struct("digit", "root"))).alias("nodes"))
    mine = F.floor(F.col("to") / unit) % fanout

    def joined(test) -> Column:
        return F.array_join(F.transform(F.filter("nodes", lambda n: test(n["digit"])), lambda n: n["root"]), "")

    level = F.struct(joined(lambda d: d < mine).alias("before"), joined(lambda d: d > mine).alias("after"))
    above = F.col("blocks") > unit  # several nodes remain at this level
    return met.select("tree", F.col("to").alias("block"), "blocks",
                      F.when(above, F.sha2(joined(lambda d: F.lit(True)), 256)).otherwise(F.col("nodes")[0]["root"]).alias("root"),
                      F.when(above, F.concat("proof", F.array(level))).otherwise(F.col("proof")).alias("proof"))


def tree_proofs(leaves: DataFrame, fanout: int = FANOUT, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Hash each tree of leaves and give every leaf its proof.

    ``leaves`` has ``tree`` (text), ``rank`` (the order of the leaves; equal ones
    go by digest), ``digest`` and ``row`` (anything to carry along).  Returns
    ``tree``, ``row``, ``digest``, ``root`` and ``proof``: for every level, from
    the leaf up, the joined digests of the siblings before and after.
    """
    width = fanout ** levels
    placed = _number(leaves.withColumn("tie", F.monotonically_increasing_id())) \
        .withColumn("block", F.floor(F.col("place") / width))
    placed = stage(placed.withColumn("blocks", F.floor((F.col("size") - 1) / width) + 1).drop("size"), "placed-leaves")

    def nodes_of(table: pa.Table) -> list[list[str]]:
        return block_levels(table["digest"].to_pylist(), fanout, levels if table["blocks"][0].as_py() > 1 else 0)

    block_schema = "tree string, block long, blocks long, root string"
    block_arrow = to_arrow_schema(T.StructType.fromDDL(block_schema))

    def root_of(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        first = table.slice(0, 1).select(["tree", "block", "blocks"])
        return first.append_column("root", pa.array([nodes_of(table)[-1][0]])).cast(block_arrow)

    blocks = placed.select("tree", "block", "blocks", "place", "digest").groupBy("tree", "block").applyInArrow(root_of, block_schema)
    blocks = stage(blocks.withColumn("proof", F.array().cast(LEVELS)), "block-roots")
    most, unit = blocks.agg(F.max("blocks")).first()[0] or 0, 1
    while unit < most:
        blocks = stage(_swap(blocks, fanout, unit), "block-roots")
        unit *= fanout

    # Only the first leaf of a block brings the block's proof to the task.
    upper = blocks.select("tree", "block", "root", F.col("proof").alias("upper"))
    joined = placed.join(upper, ["tree", "block"]).withColumn("upper", F.when(F.col("place") % width == 0, F.col("upper")))
    out = T.StructType([joined.schema[c] for c in ("tree", "row", "digest", "root")] + T.StructType.fromDDL(f"proof {LEVELS}").fields)
    arrow = to_arrow_schema(out)

    def proofs_of(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        nodes, above = nodes_of(table), table["upper"][0].as_py()
        proofs = []
        for i in range(table.num_rows):
            proof = []
            for level in nodes[:-1]:
                start = i - i % fanout
                proof.append({"before": "".join(level[start:i]), "after": "".join(level[i + 1:start + fanout])})
                i //= fanout
            proofs.append(proof + above)
        return table.select(["tree", "row", "digest", "root"]).append_column("proof", pa.array(proofs, arrow.field("proof").type)).cast(arrow)

    return joined.groupBy("tree", "block").applyInArrow(proofs_of, out)


def merkle_manifest(rows: DataFrame, digest: Column, group_col: str = "source", id_col: str = "doc_id",
                    keep: dict[str, Column] | None = None, fanout: int = FANOUT, levels: int = BLOCK_LEVELS) -> DataFrame:
    """The manifest of a table: one row for each of its rows, with a proof that leads to one root.

    Rows of a group ascend by id, NULL first; equal ids go by digest.  Groups
    ascend by name, bytewise, NULL first.  Every ``fanout`` consecutive nodes
    have one parent, the hash of their joined digests; a group of one row has its
    digest as root.  Returns the id, ``leaf``, ``subroot``, ``root``, ``proof``
    (siblings before and after, level by level, through the group's root to the
    last) and the columns of ``keep``.  ``fold_proof`` checks a row against it.

    Repeated rows are leaves of their own.  An empty table gives no rows.
    """
    row = F.struct(F.col(id_col).alias("id"), *[c.alias(f"k{i}") for i, c in enumerate((keep or {}).values())])
    name = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))  # NULL before the empty name
    leaves = stage(rows.select(name.alias("tree"), F.col(id_col).alias("rank"), digest.alias("digest"), row.alias("row")), "leaves")
    groups = stage(tree_proofs(leaves, fanout, levels), "group-proofs")
    roots = groups.groupBy("tree").agg(F.first("root").alias("digest"))
    top = tree_proofs(stage(roots.select(F.lit("").alias("tree"), F.col("tree").alias("rank"), "digest", F.struct("tree").alias("row")),
                            "group-roots"), fanout, levels)
    top = stage(top.select(F.col("row.tree").alias("tree"), F.col("root").alias("top"), F.col("proof").alias("last")), "top-proofs")
    return groups.join(top, "tree").select(
        F.col("row.id").alias(id_col), F.col("digest").alias("leaf"), F.col("root").alias("subroot"), F.col("top").alias("root"),
        F.concat("proof", "last").alias("proof"), *[F.col(f"row.k{i}").alias(name) for i, name in enumerate(keep or {})])
