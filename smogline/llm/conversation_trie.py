"""The tree of all beginnings of conversations.

Conversations that begin with the same turns share those nodes.  What a subtree
adds up to comes from parallel tree contraction: every round rakes all leaves
into their parents and splices nodes with a single child out of their chains, so
a tree of any depth is gone after a few rounds; then spliced nodes get their
totals back from the node below them.

A conversation of any length and a beginning that any share of all conversations
has are spread over tasks: turns are numbered in sorted blocks, members are
counted before they are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogline.llm.common import stored

WORD = r"[^\x20\x09-\x0D]+"
# Conversations whose ids lie within one stretch of this length are listed together.
STRETCH = 8_192
_NODE = ["depth", "a", "b"]


def _offsets(blocks: DataFrame, total: Column, name: str) -> DataFrame:
    """What earlier blocks of a conversation add up to.  Only conversations that
    lie in several blocks have a row, so there are fewer rows than two a block."""
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(blocks.select("conv_id", "block", total.over(earlier).alias(name)).where(F.col(name).isNotNull()))


def _beginnings(turns: DataFrame) -> DataFrame:
    """One row for each turn: conv_id, depth, words, (a, b), which name the
    conversation up to this turn in 128 bits, and (up_a, up_b) without it."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    slim = turns.select(
        "conv_id", "turn", *[F.xxhash64(F.lit(k), role, text).alias(c) for k, c in enumerate("ab")],
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    order = ["turn", "a", "b"]
    # Ranges are found from a sample, which reads the rows once more.
    dealt = stored(slim, "slim-turns").repartitionByRange("conv_id", *order).withColumn("block", F.spark_partition_id())
    dealt = stored(dealt, "turns")
    local = Window.partitionBy("conv_id", "block").orderBy(*order)
    here = ["conv_id", "block"]

    starts = _offsets(dealt.groupBy(here).agg(F.count("*").alias("n")), F.sum("n"), "start")
    placed = dealt.withColumn("depth", F.row_number().over(local)).join(starts, here, "left")
    placed = placed.withColumn("depth", F.col("depth") + F.coalesce("start", F.lit(0)))
    # Turns are hashed with their place and combined by exclusive or, in any grouping.
    own = {c: F.xxhash64(F.lit(k), "depth", "a", "b") for k, c in enumerate(("own_a", "own_b"))}
    placed = placed.withColumns(own)
    split = placed.join(F.broadcast(starts.select("conv_id").distinct()), "conv_id", "left_semi")
    for c in "ab":
        before = _offsets(split.groupBy(here).agg(F.bit_xor(f"own_{c}").alias("x")), F.bit_xor("x"), f"before_{c}")
        running = F.bit_xor(f"own_{c}").over(local.rowsBetween(Window.unboundedPreceding, 0))
        placed = placed.withColumn(f"run_{c}", running).join(before, here, "left")
    whole = {c: F.col(f"run_{c}").bitwiseXOR(F.coalesce(f"before_{c}", F.lit(0))) for c in "ab"}
    return placed.select(
        "conv_id", "depth", "words", *[x.alias(c) for c, x in whole.items()],
        *[x.bitwiseXOR(F.col(f"own_{c}")).alias(f"up_{c}") for c, x in whole.items()],
    )


def _ends(beginnings: DataFrame, conversations: DataFrame) -> DataFrame:
    """(depth, a, b, ends_sha256): digest of the ids of the conversations that end
    at a node.  Ids are joined within stretches first; a task then reads the
    stretches of a node in order and never holds more than one batch."""
    last = beginnings.groupBy("conv_id").agg(F.max(F.struct(*_NODE)).alias("end"))
    ends = conversations.join(last, "conv_id", "left").select("conv_id", *[F.coalesce(f"end.{c}", F.lit(0)).alias(c) for c in _NODE])
    lists = ends.groupBy(*_NODE, F.floor(F.col("conv_id") / STRETCH).alias("stretch")).agg(F.array_sort(F.collect_list("conv_id")).alias("ids"))
    lists = lists.select(*_NODE, "stretch", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for *at, ids in zip(*[batch[c].to_pylist() for c in (*_NODE, "ids")]):
                if at == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = at, hashlib.sha256(ids.encode())
            yield _batch(done)
        if node:
            yield _batch([(*node, state.hexdigest())])

    sorted_lists = lists.repartition(*_NODE).sortWithinPartitions(*_NODE, "stretch").select(*_NODE, "ids")
    return sorted_lists.mapInArrow(digests, "depth int, a long, b long, ends_sha256 string")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int32(), pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], [*_NODE, "ends_sha256"])


def nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The tree's nodes: conv_id (smallest member), depth, parent_conv_id, n_convs
    (members), n_children, words (of the last turn) and ends_sha256."""
    conversations = conversations.select("conv_id").where("conv_id is not null").distinct()
    beginnings = stored(_beginnings(turns), "beginnings")
    found = beginnings.groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *[F.max(c).alias(c) for c in ("up_a", "up_b", "words")],
    )
    root = conversations.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    nothing = {c: F.lit(0).cast("long") for c in ("a", "b", "words")}
    root = root.withColumns({"depth": F.lit(0), **nothing}).withColumns({c: F.lit(None).cast("long") for c in ("up_a", "up_b")})
    found = stored(found.unionByName(root), "nodes")

    up = ["up_depth", "up_a", "up_b"]
    children = found.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count("*").alias("n_children"))
    parents = found.select(F.col("conv_id").alias("parent_conv_id"), *[F.col(c).alias(u) for c, u in zip(_NODE, up)])
    return (
        found.join(children, _NODE, "left").join(_ends(beginnings, conversations), _NODE, "left")
        .withColumn("up_depth", F.col("depth") - 1).join(parents, up, "left")
        .select(
            "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"), "words",
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )


def _turn(depth: Column) -> Column:
    """Whose turn it is in a chain: odd depths first, then odd multiples of 2, of 4 ..."""
    return F.reverse(F.lpad(F.bin(depth), 64, "0"))


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """(conv_id, depth) of each node with the sums of ``values`` (long) over its subtree.

    ``tree`` has conv_id and depth, which name a node, and parent_conv_id (null
    for the root).  A live node carries what it has gathered (``values``) and
    ``skipped``, what the nodes had that were spliced out between it and its
    parent.  Every join of a round pairs each node with one other at most.
    """
    name, up = ["conv_id", "depth"], ["up_conv", "up_depth"]
    zero = F.struct(*[F.lit(0).cast("long").alias(v) for v in values])

    def plus(x: Column, y: Column) -> Column:
        return F.struct(*[(x[v] + y[v]).alias(v) for v in values])

    live = tree.select(
        *name, F.col("parent_conv_id").alias("up_conv"),
        F.when(F.col("parent_conv_id").isNotNull(), F.col("depth") - 1).alias("up_depth"),
        F.struct(*values).alias("own"), zero.alias("skipped"), F.lit("live").alias("fate"),
    )
    rounds = []
    while not rounds or n_live:
        is_live = F.col("fate") == "live"
        # What the last round raked goes to the parents; live children are counted.
        given = plus(F.col("own"), F.col("skipped"))
        below = live.where("fate <> 'spliced' and up_conv is not null").groupBy(*up).agg(
            F.count_if(is_live).alias("n"),
            F.max(F.when(is_live, F.col("depth"))).alias("child_depth"),
            *[F.coalesce(F.sum(F.when(~is_live, given[v])), F.lit(0)).alias(v) for v in values],
        )
        below = below.select(F.col("up_conv").alias("conv_id"), F.col("up_depth").alias("depth"), "n", "child_depth", F.struct(*values).alias("raked"))
        state = live.where(is_live).select(*name, *up, "own", "skipped").join(below, name, "left")
        turn = _turn(F.col("depth"))
        state = state.select(
            *name, *up, plus(F.col("own"), F.coalesce("raked", zero)).alias("own"), "skipped", F.coalesce("n", F.lit(0)).alias("n"),
            F.coalesce((F.col("n") == 1) & (turn > _turn(F.col("up_depth"))) & (turn > _turn(F.col("child_depth"))), F.lit(False)).alias("splice"),
        )
        over = state.where("splice").select(F.col("conv_id").alias("up_conv"), F.col("depth").alias("up_depth"), F.struct(*up, "own", "skipped").alias("over"))
        moved = F.col("over").isNotNull()
        # What lies between a moved node and the top of the node spliced out above it.
        between = plus(F.col("skipped"), F.col("over.own"))
        live = stored(state.join(over, up, "left").select(
            *name,
            *[F.when(moved, F.col(f"over.{c}")).otherwise(F.col(c)).alias(c) for c in up],
            "own",
            F.when(moved, plus(between, F.col("over.skipped"))).otherwise(F.col("skipped")).alias("skipped"),
            F.when(F.col("splice"), "spliced").when((F.col("n") == 0) & ~moved, "raked").otherwise("live").alias("fate"),
            F.when(moved, F.struct(F.col("up_conv").alias("conv_id"), F.col("up_depth").alias("depth"), between.alias("between"))).alias("freed"),
        ), "tree")
        n_live, n_freed = live.agg(F.count_if(F.col("fate") == "live"), F.count("freed")).first()
        rounds.append((live, n_freed))

    # Last round first: the node below a spliced one has its total by then.
    totals = None
    for after, n_freed in reversed(rounds):
        if n_freed:
            freed = after.where("freed is not null").select(*name, "freed")
            found = freed.join(totals, name).select("freed.conv_id", "freed.depth", plus(F.col("total"), F.col("freed.between")).alias("total"))
            totals = totals.union(stored(found, "totals"))
        raked = after.where("fate = 'raked'").select(*name, F.col("own").alias("total"))
        totals = raked if totals is None else totals.union(raked)
    return totals.select(*name, "total.*")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each different beginning of conversations, the empty one included.

    ``turns`` has conv_id, turn (anything that sorts), role and text.  Turns go by
    ``turn``, null first; equal ones by a hash of role and text, so that the order
    of rows never matters.  A null role or text counts as empty; repeated rows are
    turns of their own; turns without conv_id are left out.  ``conversations``
    (conv_id) adds those that have no turn.  Without conversations there are no rows.

    Columns: conv_id and depth, which name the node (its smallest member and its
    number of turns), parent_conv_id, n_convs, n_children, n_leaves (childless
    nodes in the subtree), saved_tokens (words that members share instead of
    repeating them, over the subtree) and ends_sha256 (digest of the members that
    end here).
    """
    turns = turns.where("conv_id is not null")
    tree = stored(nodes(turns, turns if conversations is None else conversations), "tree")
    values = {
        "n_leaves": (F.col("n_children") == 0).cast("long"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("words"),
    }
    totals = subtree_totals(tree.select("conv_id", "depth", "parent_conv_id", *[v.alias(k) for k, v in values.items()]), list(values))
    return tree.join(totals, ["conv_id", "depth"]).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
