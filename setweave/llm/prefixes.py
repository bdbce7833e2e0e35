"""The trie of conversations that start alike, with totals over every subtree."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from setweave.llm.ranks import number_rows, stored

BLOCK = 4096  # turns whose running hashes one step of a window computes


class Trie(NamedTuple):
    """Nodes of a trie, and the node that each conversation ends at (conv_id, node)."""

    nodes: DataFrame
    ends: DataFrame


def running_keys(turns: DataFrame) -> DataFrame:
    """conv_id, depth, chars, and the hashes x, y of the turns up to each turn; px, py are those before it.

    Turns are hashed with their place, so the exclusive or of any number of them
    names their sequence. A long conversation is summed up in blocks, each by itself.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.col("turn").isNotNull().alias("known"), "turn", F.xxhash64(role, text).alias("r"), F.xxhash64(text, F.lit(1), role).alias("s"),
        F.char_length(text).cast("long").alias("chars"),
    )
    rows = number_rows(rows, ["known", "turn", "r", "s"], within="conv_id", name="at")
    rows = rows.select("conv_id", "at", "chars", F.floor(F.col("at") / BLOCK).alias("block"), F.xxhash64("r", "at").alias("r"), F.xxhash64("s", "at").alias("s"))
    so_far = Window.partitionBy("conv_id", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "block").agg(F.bit_xor("r").alias("br"), F.bit_xor("s").alias("bs"))
    blocks = blocks.select("conv_id", "block", *(F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(c) for c in ("br", "bs")))
    keys = rows.withColumns({"x": F.bit_xor("r").over(so_far), "y": F.bit_xor("s").over(so_far)}).join(blocks, ["conv_id", "block"])
    keys = keys.withColumns({"x": F.col("x").bitwiseXOR(F.col("br")), "y": F.col("y").bitwiseXOR(F.col("bs"))})
    return keys.select(
        "conv_id", (F.col("at") + 1).alias("depth"), "chars", "x", "y", F.col("x").bitwiseXOR(F.col("r")).alias("px"), F.col("y").bitwiseXOR(F.col("s")).alias("py")
    )


def subtree_sums(nodes: DataFrame, values: Sequence[str]) -> DataFrame:
    """id and ``values`` (longs), each summed over the subtree, of a forest of nodes (id, parent or null, values).

    Parallel tree contraction. Every round takes all leaves off and adds
    them to their parents (rake), and takes nodes with a single child out of
    their chains, of two neighbours at most one (compress). What such a node
    holds then travels with its child. So the rounds grow with the logarithm of
    the number of nodes, however deep a chain is. At the end the nodes taken out
    get their totals from their former children, the last ones first. Each round
    is stored, so a lost executor costs no more than its own work.
    """
    coin = lambda turn: F.xxhash64("id", F.lit(turn)) % 2 == 0
    plus = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    # <value>_up: what a node passes to its parent besides its own total.
    alive = nodes.select("id", "parent", *values, *(F.lit(0).cast("long").alias(f"{v}_up") for v in values))
    done, taken_out, turn = [], [], 0
    while turn == 0 or not alive.isEmpty():
        children = alive.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(F.count("*").alias("n"), F.max("id").alias("child"))
        seen = stored(alive.join(children, "id", "left"), "trie-round")
        leaves = seen.where("n is null")
        done.append(leaves.select("id", *values))
        raked = leaves.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(*(F.sum(F.col(v) + F.col(f"{v}_up")).alias(f"{v}_raked") for v in values))
        goes = F.expr("n = 1 and parent is not null") & coin(turn)
        tops = seen.where(goes).select(
            F.col("child").alias("id"), F.col("id").alias("top"), F.col("parent").alias("above"), *(c for v in values for c in (F.col(v).alias(f"{v}_top"), F.col(f"{v}_up").alias(f"{v}_top_up")))
        )
        chains = stored(seen.where("n is not null").where(~goes).join(tops, "id"), "trie-chains")
        taken_out.append(chains.select(F.col("top").alias("id"), F.col("id").alias("below"), *((F.col(f"{v}_top") + F.col(f"{v}_up")).alias(f"{v}_top") for v in values)))
        moved = chains.select("id", "above", *((F.col(f"{v}_top") + F.col(f"{v}_top_up")).alias(f"{v}_moved") for v in values))
        rest = seen.where("n is not null").join(chains.select(F.col("top").alias("id")), "id", "left_anti").join(raked, "id", "left").join(moved, "id", "left")
        alive = stored(
            rest.select(
                "id", F.coalesce("above", "parent").alias("parent"), *(plus(v, f"{v}_raked").alias(v) for v in values), *(plus(f"{v}_up", f"{v}_moved").alias(f"{v}_up") for v in values)
            ),
            "trie-nodes",
        )
        turn += 1
    totals = reduce(DataFrame.unionAll, done)
    for chains in reversed(taken_out):
        if not chains.isEmpty():
            found = chains.join(totals.withColumnRenamed("id", "below"), "below").select("id", *((F.col(f"{v}_top") + F.col(v)).alias(v) for v in values))
            totals = stored(totals.unionAll(found), "trie-totals")
    return totals


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text).

    A node is a distinct sequence of first turns; the root, of depth 0, has
    none. Its conversations are those that start with it. A node is named by the
    smallest of them, conv_id, and its depth. The other columns: parent_conv_id
    (with depth - 1, the parent's name), n_convs, n_children, n_leaves (nodes
    without children in its subtree), and saved, which is how many characters of
    its subtree need not be processed again when shared turns are kept.

    Turns count in order of turn, nulls first; ties are ordered by content. Null
    roles and texts count as empty, repeated rows as further turns. Rows without a conv_id are left out.
    ``conversations`` (conv_id) may name conversations without any turn. No
    conversations give no nodes.
    """
    keys = stored(running_keys(turns), "trie-keys")
    ids = keys.select("conv_id")
    ids = (ids if conversations is None else ids.unionAll(conversations.select("conv_id").where("conv_id is not null"))).distinct()
    name = lambda conv, depth: F.when(conv.isNotNull(), F.struct(conv.alias("conv_id"), depth.alias("depth")))
    nothing = lambda *names: [F.lit(0).cast("long").alias(n) for n in names]
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    groups = keys.groupBy("x", "y", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *(F.max(c).alias(c) for c in ("chars", "px", "py"))
    )
    groups = groups.unionByName(root.select("conv_id", "n_convs", *nothing("x", "y", "depth", "chars", "px", "py")))
    groups = stored(groups, "trie-groups")
    above = groups.select(F.col("x").alias("px"), F.col("y").alias("py"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    nodes = groups.join(above, ["px", "py", "depth"], "left")
    nodes = nodes.select(
        name(F.col("conv_id"), F.col("depth")).alias("id"), name(F.col("parent_conv_id"), F.col("depth") - 1).alias("parent"), "n_convs", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")
    )
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "id", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = stored(nodes.withColumn("n_leaves", (F.col("n_children") == 0).cast("long")), "trie-nodes")
    totals = subtree_sums(nodes, ["n_leaves", "saved"])
    nodes = nodes.drop("n_leaves", "saved").join(totals, "id")
    last = keys.groupBy("conv_id").agg(F.max(F.struct("depth", "x", "y")).alias("last"))
    last = ids.join(last, "conv_id", "left").select("conv_id", *(F.coalesce(f"last.{c}", F.lit(0)).alias(c) for c in ("depth", "x", "y")))
    ends = last.join(groups.select("x", "y", "depth", F.col("conv_id").alias("first")), ["x", "y", "depth"])
    return Trie(
        nodes.select("id.conv_id", "id.depth", F.col("parent.conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved"),
        ends.select("conv_id", name(F.col("first"), F.col("depth")).alias("node")),
    )
