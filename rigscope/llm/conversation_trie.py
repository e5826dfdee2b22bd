"""The prefix trie of conversations: which turns they share from the first on.

Every distinct sequence of first turns is a node. Training on a trie instead of
single conversations encodes each shared turn once, and the sums over subtrees say
how much that saves, and where.

Sums over subtrees take a number of join rounds that grows with the logarithm of the
longest conversation, not with its length. Every round rakes the leaves, whose
sums go to their parents, and compresses chains: of the nodes with one child, about
every second one is taken out and its child tied to its parent. When only
the root is left, the rounds are undone, and each node taken out finds its sum from
that of the child it had.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigscope.llm.tables import staged

#: Ids collected at once: those that agree but for the last digits.
_ID_BLOCK = 10_000


def subtree_sums(tree: DataFrame, values: Sequence[str]) -> DataFrame:
    """``node`` and, for each of ``values``, its sum over the node and all below it.

    ``tree`` has a row for each ``node`` (long) with its ``parent`` (null for roots), the
    ``depth`` of both (``parent_depth``; a child's is greater) and the values (long).
    A parent may have any share of all nodes as children.
    """
    children = tree.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    live = staged(tree.select("node", "depth", "parent", "parent_depth", *values).join(children, "node", "left").fillna(0, ["n_children"]), "live")
    rounds, bit = [], 0
    while not (below := live.where("parent is not null")).isEmpty():
        deepest = below.agg(F.max("depth")).first()[0]
        bit = bit if deepest >> bit else 0
        leaf = F.col("n_children") == 0
        raked = below.groupBy(F.col("parent").alias("node")).agg(
            *[F.sum(F.when(leaf, F.col(v)).otherwise(0)).alias(f"_{v}") for v in values],
            F.count(F.when(~leaf, 1)).alias("_left"), F.max(F.when(~leaf, F.struct("node", "depth"))).alias("child"))
        # Of a child and its parent the bit is set in the child's depth alone, so they never go together.
        chosen = F.expr(f"_left = 1 and parent is not null and shiftright(depth, {bit}) % 2 = 1 and shiftright(parent_depth, {bit}) % 2 = 0")
        inner = staged(live.where(~leaf).join(raked, "node").select(
            "node", "depth", "parent", "parent_depth", *[(F.col(v) + F.col(f"_{v}")).alias(v) for v in values],
            F.col("_left").alias("n_children"), "child", chosen.alias("out")), "inner")
        out = inner.where("out")
        changes = out.select(F.col("parent").alias("node"), *[F.col(v).alias(f"_{v}") for v in values], F.lit(None).cast("struct<node:bigint,depth:int>").alias("up"))
        changes = changes.unionByName(out.select(F.col("child.node").alias("node"), *[F.lit(0).cast("long").alias(f"_{v}") for v in values],
                                                 F.struct(F.col("parent").alias("node"), F.col("parent_depth").alias("depth")).alias("up")))
        changes = changes.groupBy("node").agg(*[F.sum(f"_{v}").alias(f"_{v}") for v in values], F.max("up").alias("up"))
        rounds.append((live.where(leaf & F.col("parent").isNotNull()), out))
        live = staged(inner.where("not out").join(changes, "node", "left").select(
            "node", "depth", F.coalesce("up.node", "parent").alias("parent"), F.coalesce("up.depth", "parent_depth").alias("parent_depth"),
            *[(F.col(v) + F.coalesce(f"_{v}", F.lit(0))).alias(v) for v in values], "n_children")
            .unionByName(live.where(leaf & F.col("parent").isNull()).select("node", "depth", "parent", "parent_depth", *values, "n_children")), "live")
        bit += 1
    found = [live.select("node", *values)]
    for leaves, out in reversed(rounds):
        known = reduce(DataFrame.union, found).toDF("_node", *[f"_{v}" for v in values])
        chains = out.join(known, F.col("child.node") == F.col("_node")).select("node", *[(F.col(v) + F.col(f"_{v}")).alias(v) for v in values])
        found.append(staged(leaves.select("node", *values).union(chains), "sums"))
    return reduce(DataFrame.union, found)


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` needs ``conv_id``, ``turn`` (their order, null first; turns that tie go
    by role and text), ``role`` and ``text``; null roles and texts are empty, rows
    without ``conv_id`` and other columns are ignored. ``conversations`` names in ``conv_id`` those
    that count, even without turns; by default those with turns. Returns:

    - ``conv_id`` and ``depth``, which name the node: the least of its conversations, and its number of turns;
    - ``parent_conv_id``: with ``depth - 1`` the parent's name; null for the root;
    - ``n_convs``, conversations that start so; ``ended``, the sorted ids of those that end there;
    - ``n_children``; ``n_leaves``, nodes below without a child (itself if it has none);
    - ``saved_bytes``: what the trie saves in its subtree, each text's UTF-8 bytes once for every conversation but one.
    """
    turns = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    ids = (turns if conversations is None else conversations.where("conv_id is not null")).select(F.col("conv_id").cast("long")).distinct()
    turns = turns.join(ids, "conv_id", "left_semi")
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    # A prefix is known by 128 bits: its turns' hashes, which depend on their places, combined.
    placed = turns.withColumn("depth", F.row_number().over(order)).select(
        "conv_id", "depth", F.octet_length("text").cast("long").alias("bytes"),
        F.xxhash64("depth", "role", "text").alias("h1"), F.xxhash64(F.lit("second"), "text", "role", "depth").alias("h2"))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    prefixes = placed.select("conv_id", "depth", "bytes", "h1", "h2", F.bit_xor("h1").over(so_far).alias("k1"), F.bit_xor("h2").over(so_far).alias("k2"))
    prefixes = staged(prefixes.select("conv_id", "depth", "bytes", "k1", "k2", F.col("k1").bitwiseXOR(F.col("h1")).alias("up1"),
                                      F.col("k2").bitwiseXOR(F.col("h2")).alias("up2")).unionByName(
        ids.select("conv_id", *[F.lit(0).cast(kind).alias(c) for c, kind in
                                (("depth", "int"), ("bytes", "long"), ("k1", "long"), ("k2", "long"), ("up1", "long"), ("up2", "long"))])), "prefixes")
    key = ["depth", "k1", "k2"]
    nodes = prefixes.groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                                       *[F.first(c).alias(c) for c in ("bytes", "up1", "up2")])
    nodes = staged(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("k1").alias("up1"), F.col("k2").alias("up2"),
                           F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(parents, ["depth", "up1", "up2"], "left")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = staged(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "tied")
    sums = subtree_sums(nodes.select(
        "node", "parent", "depth", (F.col("depth") - 1).alias("parent_depth"), (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_bytes")), ["n_leaves", "saved_bytes"])
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct(*key)).alias("last")).select("conv_id", "last.*")
    # Many conversations may end alike: blocks of ids are sorted each, then laid in order.
    block = F.floor(F.col("conv_id") / _ID_BLOCK).alias("block")
    ended = (last.groupBy(*key, block).agg(F.sort_array(F.collect_list("conv_id")).alias("ids")).groupBy(*key)
             .agg(F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("block", "ids"))), lambda b: b["ids"])).alias("ended")))
    return nodes.join(sums, "node").join(ended, key, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes",
        F.coalesce("ended", F.array().cast("array<bigint>")).alias("ended"))
