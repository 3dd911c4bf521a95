"""The tree of common beginnings of conversations, with totals over all its subtrees.

A node stands for a distinct sequence of first turns; its members are the conversations that begin
with it. The root stands for no turns and has all conversations as members.

Totals over subtrees are found by centroid decomposition of the links from nodes to their parents.
The centroid of a part of the tree is the deepest node below which half of the part's weight lies.
Its subtree is added up once and credited to the nodes from the centroid to the top of the part;
then the centroid is taken out, and what lies above it and below each of its children are parts of
their own, of at most half the weight. The number of rounds thus grows with the logarithm of the
table, also for long chains. Parts of little weight are finished by one task each.

Turns are ordered by turn number (null first), then by a hash of their content. Null roles and
texts count as empty, so equal turns that differ in that only are equal. Repeated rows are turns of
their own. No conversations give no nodes. Extra columns are not read. Neither a long conversation
nor a common beginning is gathered in one task; sequences are compared by 128-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edrscope.llm.staging import staged

PART_WEIGHT = 4_000  # parts of the tree up to this weight are finished by one task
_BIN_ROWS = 2_000  # nodes that one call gets, on average
_BROADCAST_ROWS = 100_000  # while there are fewer parts, some may hold much of the tree, so nodes stay where they are
_NODE = "struct<a: long, b: long>"


def conversation_steps(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation and number of first turns, from 0 to all.

    ``turns`` has conv_id, turn, role and text; ``conversations`` (conv_id) may name more
    conversations, which have no turns. Returns ``conv_id``, ``depth``, ``node`` and ``parent`` (hashes
    of the sequence with and without its last turn), ``size`` (code points of the last text) and
    ``left`` (turns that follow, this one included; 1 at the end).
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select(
        "conv_id",
        "turn",
        F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), role, text).alias("b"),
        F.length(text).cast("long").alias("size"),
        F.spark_partition_id().alias("source"),
    )
    order = ["turn", "a", "b", "source"]
    rows = staged(rows.repartitionByRange("conv_id", *order).withColumn("slice", F.spark_partition_id()))
    rows = _running(rows.withColumn("one", F.lit(1).cast("long")), order, {"depth": "one"}, F.sum, lambda x, y: x + y)
    rows = rows.withColumns({h: F.xxhash64("depth", h) for h in "ab"})
    rows = _running(rows, ["depth"], {"node_a": "a", "node_b": "b"}, F.bit_xor, lambda x, y: x.bitwiseXOR(y))
    steps = rows.select(
        "conv_id",
        "depth",
        F.struct(F.col("node_a").alias("a"), F.col("node_b").alias("b")).alias("node"),
        F.struct(F.col("node_a").bitwiseXOR(F.col("a")).alias("a"), F.col("node_b").bitwiseXOR(F.col("b")).alias("b")).alias("parent"),
        "size",
    )
    ids = turns.select("conv_id")
    ids = (ids.union(conversations.select("conv_id")) if conversations else ids).distinct()
    zero = F.lit(0).cast("long")
    starts = ids.select("conv_id", zero.alias("depth"), F.struct(zero.alias("a"), zero.alias("b")).alias("node"), F.lit(None).cast(_NODE).alias("parent"), zero.alias("size"))
    steps = staged(steps.union(starts))
    lengths = steps.groupBy("conv_id").agg(F.max("depth").alias("turns"))
    return staged(steps.join(lengths, "conv_id").withColumn("left", F.col("turns") - F.col("depth") + 1).drop("turns"))


def _running(rows: DataFrame, order: list[str], names: dict[str, str], total: Callable, add: Callable[[Column, Column], Column]) -> DataFrame:
    """``rows`` with running totals within each conversation, for the columns named in ``names``.

    Totals run within slices of the table; what earlier slices of the same conversation hold is
    added afterwards. Only conversations that go on in a further slice have such rows, so there are
    fewer of them than slices.
    """
    within = Window.partitionBy("conv_id", "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    held = rows.groupBy("conv_id", "slice").agg(*[total(c).alias(f"held_{n}") for n, c in names.items()])
    earlier = held.select("conv_id", "slice", *[total(f"held_{n}").over(before).alias(f"before_{n}") for n in names])
    earlier = earlier.filter(" and ".join(f"before_{n} is not null" for n in names))
    sums = {n: total(c).over(within) for n, c in names.items()}
    joined = rows.withColumns(sums).join(F.broadcast(earlier), ["conv_id", "slice"], "left")
    whole = {n: add(F.col(n), F.coalesce(f"before_{n}", F.lit(0))) for n in names}
    return joined.withColumns(whole).drop(*[f"before_{n}" for n in names])


def prefix_tree(steps: DataFrame) -> DataFrame:
    """The nodes of the tree, from the steps of all conversations.

    Returns ``node``, ``parent``, ``conv_id`` (smallest member), ``parent_conv_id``, ``depth``, ``n_convs``
    (members), ``n_children``, and over the node's subtree ``n_leaves`` and ``saved`` (code points
    that need not be read again, as members share the last turn of a node).
    """
    nodes = steps.groupBy("node", "parent", "depth", "size").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum("left").alias("weight")
    )
    nodes = staged(nodes)
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(children, "node", "left").join(parents, "parent", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    own = nodes.withColumns({"n_leaves": (F.col("n_children") == 0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("size")})
    return add_up_subtrees(own, steps, ["n_leaves", "saved"]).drop("weight", "size")


def add_up_subtrees(nodes: DataFrame, steps: DataFrame, values: list[str]) -> DataFrame:
    """``nodes`` with each column of ``values`` (long) summed over the node and all below it.

    ``weight`` of a node must be the sum over its subtree of some positive number for each node.
    ``steps`` tells the ancestors of a node: they are the steps of any of its members.
    """
    zero = F.lit(0).cast("long")
    root = F.struct(zero.alias("a"), zero.alias("b"))
    nodes = nodes.withColumns({"part": root, **{f"below_{v}": zero for v in values}})
    ancestors = steps.select("conv_id", F.col("depth").alias("at"), F.col("node").alias("ancestor"), F.col("parent").alias("over_ancestor"))
    while True:
        nodes = staged(nodes)
        heavy = nodes.groupBy("part").agg(F.max("weight").alias("part_weight")).filter(F.col("part_weight") > PART_WEIGHT)
        parts = heavy.count()
        if not parts:
            break
        each_part = F.broadcast if parts <= _BROADCAST_ROWS else lambda small: small  # one row a part, under 100 bytes
        to_top = nodes.join(each_part(heavy), "part").filter(2 * F.col("weight") >= F.col("part_weight"))
        centroids = to_top.groupBy("part", "part_weight").agg(F.max(F.struct("depth", "node", "weight")).alias("centroid"))
        level = F.least(F.col("depth"), F.col("centroid.depth") + 1)  # of the centroid's child above a node
        marked = nodes.join(each_part(centroids), "part", "left").withColumn("at", level).join(ancestors, ["conv_id", "at"])
        marked = marked.withColumns(
            {
                "is_centroid": F.coalesce(F.col("node") == F.col("centroid.node"), F.lit(False)),
                "under": F.coalesce((F.col("depth") > F.col("centroid.depth")) & (F.col("over_ancestor") == F.col("centroid.node")), F.lit(False)),
            }
        )
        found = marked.filter("under or is_centroid").groupBy("part").agg(*[F.sum(v).alias(f"found_{v}") for v in values])
        is_centroid, above = F.col("is_centroid"), (2 * F.col("weight") >= F.col("part_weight")) & ~F.col("is_centroid")
        nodes = marked.join(each_part(found), "part", "left").select(
            *[c for c in nodes.columns if c not in ("part", "weight", *values) and not c.startswith("below_")],
            F.when(F.col("under"), F.col("ancestor")).when(is_centroid, F.col("node")).otherwise(F.col("part")).alias("part"),
            F.when(is_centroid, 1).when(above, F.col("weight") - F.col("centroid.weight")).otherwise(F.col("weight")).alias("weight"),
            *[F.when(is_centroid, 0).otherwise(F.col(v)).alias(v) for v in values],
            *[(F.col(f"below_{v}") + F.when(above | is_centroid, F.col(f"found_{v}")).otherwise(0)).alias(f"below_{v}") for v in values],
        )
    bins = nodes.count() // _BIN_ROWS + 1
    summed = nodes.groupBy(F.pmod(F.xxhash64("part"), F.lit(bins))).applyInArrow(_finish_parts(values), nodes.schema)
    totals = {v: F.col(v) + F.col(f"below_{v}") for v in values}
    return summed.withColumns(totals).drop("part", *[f"below_{v}" for v in values])


def _finish_parts(values: list[str]) -> Callable[[pa.Table], pa.Table]:
    """Adds up the subtrees within whole parts, from the deepest nodes to the tops."""

    def finish(rows: pa.Table) -> pa.Table:
        node, parent, part = ([n and (n["a"], n["b"]) for n in rows[c].to_pylist()] for c in ("node", "parent", "part"))
        place = {n: i for i, n in enumerate(node)}
        depth = rows["depth"].to_pylist()
        order = [i for i in sorted(range(len(node)), key=lambda i: -depth[i]) if node[i] != part[i]]
        for value in values:
            sums = rows[value].to_pylist()
            for i in order:
                sums[place[parent[i]]] += sums[i]
            rows = rows.set_column(rows.schema.get_field_index(value), value, pa.array(sums, pa.int64()))
        return rows

    return finish


def end_digests(steps: DataFrame) -> DataFrame:
    """``(node, ends_sha256)``: digest of the ids of the conversations that end at each node.

    It is the SHA-256 of the decimal ids, in ascending order and joined by commas. Ids are joined in
    slices first; one task then reads the slices of a node in order, without holding them. Nodes
    where no conversation ends have no row.
    """
    ends = steps.filter("left = 1").select("node", "conv_id").repartitionByRange("node", "conv_id")
    slices = ends.groupBy("node", F.spark_partition_id().alias("slice")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    joined = slices.select("node", F.get("ids", F.lit(0)).alias("first"), F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    return joined.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_digests, f"node {_NODE}, ends_sha256 string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("node", pa.struct([("a", pa.int64()), ("b", pa.int64())])), ("ends_sha256", pa.string())])
    current, digest = None, None
    for batch in batches:
        done = []
        for node, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if node == current:
                digest.update(b"," + ids.encode())
                continue
            if current:
                done.append({"node": current, "ends_sha256": digest.hexdigest()})
            current, digest = node, hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_pylist(done, schema)
    if current:
        yield pa.RecordBatch.from_pylist([{"node": current, "ends_sha256": digest.hexdigest()}], schema)
