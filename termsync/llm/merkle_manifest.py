"""Merkle manifest of a dataset: one root hash, and for every row a proof that it belongs to it.

Every row has a leaf hash.  The leaves of each tree (say, of each language) are ordered by id
and hashed together in runs of 8, level by level, down to one hash: the *subroot*.  The
subroots are leaves of one more tree, whose last hash is the root of the dataset.

1. Leaves are numbered within their tree and cut into blocks of consecutive ones, 4,096 by
   default.  A task hashes a block down to one node.
2. *Butterfly exchange*: in each round, groups of 8 neighbouring subtrees swap their hashes.
   A block gets them from the blocks that have its own place in the other subtrees, and
   hashes the next ancestor itself, as do all other blocks below that ancestor.  After the
   last round every block knows the path up to its root, so nothing is passed down again.
3. Blocks hash their leaves once more and return each leaf's path.

A block is a small row, and no round depends on how many rows a block holds.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termsync.sources.workspace import materialize

FANOUT = 8
#: What a node's siblings hash to on one level: those before it and those after it, joined.
STEP = "struct<before:string,after:string>"


def leaf_hash(*columns: Column) -> Column:
    """Hash of a row's values: ``-`` for NULL, else the length in bytes, ``:`` and the value."""

    def part(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*[part(c) for c in columns]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to along ``proof``; it differs from the dataset's root if
    the row was changed."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def _joined_hash(nodes: list[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def _hash_block(leaves: list[str], levels: int | None) -> tuple[str, list[list[list[str]]]]:
    """The node that a block comes to, and the runs of each level.  ``levels`` is None for a
    tree of one block, which ends with a single node."""
    nodes, runs = leaves, []
    while (len(nodes) > 1) if levels is None else (len(runs) < levels):
        runs.append([nodes[i : i + FANOUT] for i in range(0, len(nodes), FANOUT)])
        nodes = [_joined_hash(run) for run in runs[-1]]
    return nodes[0], runs


def _numbered(rows: DataFrame) -> DataFrame:
    """Rows with the number of their tree, their place in it from 0, and its size."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["tree_key", "id", "leaf"]
    ordered = rows.repartitionByRange(parts, *keys, F.xxhash64("row")).sortWithinPartitions(*keys)
    ordered = materialize(ordered.withColumn("at", F.monotonically_increasing_id()), "ordered_leaves")
    ordered = ordered.withColumn("part", F.shiftright("at", 33))
    # one row for each partition and each tree: small enough for one task
    sizes = ordered.groupBy("tree_key", "part").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    in_tree = Window.partitionBy("tree_key")
    offsets = sizes.select(
        "tree_key",
        "part",
        (F.sum("n").over(in_tree.orderBy("part")) - F.col("n") - F.col("first")).alias("offset"),
        F.sum("n").over(in_tree).alias("size"),
        (F.dense_rank().over(Window.orderBy(F.asc_nulls_first("tree_key"))) - 1).cast("long").alias("tree"),
    )
    offsets = materialize(offsets, "leaf_offsets").withColumnRenamed("part", "own_part").withColumnRenamed("tree_key", "own_key")
    same = (F.col("part") == F.col("own_part")) & F.col("tree_key").eqNullSafe(F.col("own_key"))
    return ordered.join(offsets, same).select("row", "leaf", "tree", (F.col("at") + F.col("offset")).alias("place"), "size")


def exchange(nodes: DataFrame) -> DataFrame:
    """The path from every node to the last hash of its tree.

    ``nodes`` has ``tree``, ``place`` (0 to ``size`` - 1), ``size`` and ``node``.  Returns
    ``tree``, ``place``, ``node`` (now the last hash) and ``path``, an array of steps.
    """
    current = materialize(nodes.withColumn("path", F.array().cast(f"array<{STEP}>")), "exchange_nodes")
    largest = current.agg(F.max("size")).first()[0] or 0
    width = 1  # nodes below one subtree
    while width < largest:
        subtree, low = F.floor(F.col("place") / width), F.col("place") % width
        # the last subtree may have fewer nodes, which then answer for the missing ones
        below = F.least(F.lit(width), F.col("size") - subtree * width)
        served = F.when(below == width, F.array(low)).otherwise(F.sequence(low, F.lit(width - 1).cast("long"), below))
        unfinished = current.where(F.col("size") > width)
        told = unfinished.select("tree", subtree.alias("subtree"), "node", F.explode(served).alias("low"))
        runs = (
            told.groupBy("tree", F.floor(F.col("subtree") / FANOUT).alias("group"), "low")
            .agg(F.sort_array(F.collect_list(F.struct("subtree", "node"))).alias("run"))
            .withColumn("parent", F.sha2(F.array_join("run.node", ""), 256))
        )
        members = current.withColumns({"group": F.floor(F.col("place") / (width * FANOUT)), "low": low, "subtree": subtree})

        def side(keep) -> Column:
            return F.array_join(F.transform(F.filter("run", keep), lambda other: other["node"]), "")

        step = F.struct(
            side(lambda other: other["subtree"] < F.col("subtree")).alias("before"),
            side(lambda other: other["subtree"] > F.col("subtree")).alias("after"),
        )
        current = materialize(
            members.join(runs, ["tree", "group", "low"], "left").select(
                "tree",
                "place",
                "size",
                F.coalesce("parent", "node").alias("node"),
                F.when(F.col("run").isNull(), F.col("path")).otherwise(F.concat("path", F.array(step))).alias("path"),
            ),
            "exchange_nodes",
        )
        width *= FANOUT
    return current.drop("size")


def merkle_manifest(rows: DataFrame, leaf: Column, tree_col: str, id_col: str, levels_in_block: int = 4) -> DataFrame:
    """Hash all rows to one root, in a tree for each value of ``tree_col``.

    ``leaf`` is the hash of a row; see :func:`leaf_hash`.  Returns for every row: ``row`` (a
    struct of all its columns), ``leaf``, ``subroot`` (last hash of its tree), ``root``, and
    ``proof``: the siblings before and after it on every level up to the root, from which
    :func:`fold_proof` gets the root again.  Leaves are ordered by id and subroots by
    ``tree_col``, both with NULLs first; texts compare by their UTF-8 bytes.  Rows that repeat
    an id are ordered by their hash, so equal data always has the same root.  A table of one
    row is its own root, and an empty table has no rows and no root.
    """
    block_size = FANOUT**levels_in_block
    packed = rows.select(
        F.struct("*").alias("row"), leaf.alias("leaf"), F.col(tree_col).alias("tree_key"), F.col(id_col).alias("id")
    )
    leaves = _numbered(packed).withColumn("block", F.floor(F.col("place") / block_size))
    kinds = "tree long, place long, size long, node string"

    def levels(size: int) -> int | None:
        return levels_in_block if size > block_size else None

    def to_node(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        size = block["size"][0].as_py()
        node, _ = _hash_block(block["leaf"].to_pylist(), levels(size))
        row = {"tree": block["tree"][0].as_py(), "place": block["block"][0].as_py(), "size": -(-size // block_size), "node": node}
        return pa.Table.from_pylist([row], pa.schema([(k, pa.string() if k == "node" else pa.int64()) for k in row]))

    blocks = leaves.select("leaf", "tree", "place", "size", "block").groupBy("tree", "block").applyInArrow(to_node, kinds)
    in_trees = exchange(blocks)
    subroots = in_trees.where("place = 0").select("tree", "node")
    trees = subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), "node")
    trees = exchange(trees.withColumn("size", F.lit(trees.count()).cast("long")))
    upper = in_trees.select("tree", F.col("place").alias("block"), F.col("node").alias("subroot"), "path").join(
        trees.select(F.col("place").alias("tree"), F.col("node").alias("root"), F.col("path").alias("root_path")), "tree"
    )
    upper = materialize(upper.withColumn("path", F.concat("path", "root_path")).drop("root_path"), "block_paths")

    fields = [(name, leaves.schema[name].dataType) for name in ("row", "leaf")]
    fields += [(name, T.StringType()) for name in ("subroot", "root")] + [("proof", upper.schema["path"].dataType)]
    schema = T.StructType([T.StructField(*field) for field in fields])

    def to_proofs(block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        _, runs = _hash_block(block["leaf"].to_pylist(), levels(block["size"][0].as_py()))
        path, n = above["path"][0].as_py(), block.num_rows
        proofs = []
        for i in range(n):
            proof = []
            for level in runs:
                run, own = level[i // FANOUT], i % FANOUT
                proof.append({"before": "".join(run[:own]), "after": "".join(run[own + 1 :])})
                i //= FANOUT
            proofs.append(proof + path)
        ends = [pa.array([above[name][0].as_py()] * n, pa.string()) for name in ("subroot", "root")]
        columns = [block["row"], block["leaf"], *ends, pa.array(proofs, above.schema.field("path").type)]
        return pa.table(columns, names=["row", "leaf", "subroot", "root", "proof"])

    return (
        leaves.groupBy("tree", "block")
        .cogroup(upper.groupBy("tree", "block"))
        .applyInArrow(to_proofs, schema)
    )
