"""The trie of conversations that begin alike, with totals of every subtree.

A node is a sequence of first turns; its members are the conversations that
start with it.  A running exclusive-or over hashes of the turns and their
places names each sequence by 128 bits, so nodes and their parents are found
without comparing texts.

Totals are gathered by tree contraction.  Each round first rakes the leaves:
they add what they hold to their parents and go.  Then it compresses unary
chains: a node with one child goes, hands what it holds to its parent and its
place to the child.  Of neighbours in a chain only every other one goes, told
by one binary digit of their depths, another in each round.  The rounds grow with
the logarithm of the longest chain, not with its length.  Last, the rounds are
gone through backwards, and a compressed node gets its total from that child.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.ordering import with_positions
from ..session import checkpoint_root

BUCKET_ROWS = 100_000         # neighbouring turns that one task hashes in order
CHUNK_IDS = 10_000            # conversation ids written out together
ID, UP = ["x", "y"], ["px", "py"]
TOTALS = ["leaves", "saved"]


def ranked_turns(turns: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) with their place in the conversation from 1.

    They are ordered by turn (null first), role and text; null roles and texts
    become empty, and turns without conv_id are left out.  No task holds a
    whole conversation.
    """
    clean = turns.where("conv_id is not null").select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    placed = with_positions(clean, ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"], "at")
    first = placed.groupBy("conv_id").agg(F.min("at").alias("first"))
    return placed.join(first, "conv_id").select("conv_id", "role", "text", "at", (F.col("at") - F.col("first") + 1).alias("place"))


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with the name (x, y) of the sequence up to it, and (px, py) of the one before."""
    own = turns.select("conv_id", "place", "at", F.octet_length("text").cast("long").alias("size"),
                       F.xxhash64("place", "role", "text").alias("hx"),
                       F.xxhash64("text", F.lit("\0"), "role", "place").alias("hy"),
                       F.floor(F.col("at") / BUCKET_ROWS).alias("bucket"))
    inside = Window.partitionBy("conv_id", "bucket").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    # What earlier buckets add: only conversations that cross a bucket's edge have any.
    parts = own.groupBy("conv_id", "bucket").agg(F.bit_xor("hx").alias("bx"), F.bit_xor("hy").alias("by"))
    earlier = Window.partitionBy("conv_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("conv_id", "bucket", F.bit_xor("bx").over(earlier).alias("cx"),
                           F.bit_xor("by").over(earlier).alias("cy")).where("cx is not null")
    run = own.select("*", F.bit_xor("hx").over(inside).alias("ix"), F.bit_xor("hy").over(inside).alias("iy")) \
        .join(carried, ["conv_id", "bucket"], "left")
    x, y = (F.col(f"i{c}").bitwiseXOR(F.coalesce(f"c{c}", F.lit(0))) for c in "xy")
    return run.select("conv_id", "place", "size", x.alias("x"), y.alias("y"),
                      x.bitwiseXOR(F.col("hx")).alias("px"), y.bitwiseXOR(F.col("hy")).alias("py"))


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """Sums of ``leaves`` and ``saved`` over each node's subtree (x, y, leaves, saved).

    ``nodes`` has x, y, px, py (null for the root), depth, kids and the two
    values.  A forest works like a tree.
    """
    def named(columns: list[str], name: str) -> list[Column]:
        return [F.col(c).alias(f"{name}_{c}") for c in columns]

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*UP).agg(*[F.sum(c).alias(f"more_{c}") for c in TOTALS], F.count("*").alias("gone")) \
            .select(F.col("px").alias("x"), F.col("py").alias("y"), *[f"more_{c}" for c in TOTALS], "gone")

    def with_more(rows: DataFrame, more: DataFrame) -> DataFrame:
        return rows.join(more, ID, "left").withColumns(
            {c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in TOTALS})

    root = F.col("px").isNull()
    state = nodes.select(*ID, *UP, "depth", (F.col("depth") - 1).alias("above"), "kids", *TOTALS).checkpoint()
    bits = max(1, int(state.agg(F.max("depth")).first()[0] or 0).bit_length())
    done, bit = [], 0
    while not state.where(~root).isEmpty():
        leaves = state.where(~root & (F.col("kids") == 0))
        raked = with_more(state.where(root | (F.col("kids") > 0)), summed(leaves)) \
            .withColumn("kids", F.col("kids") - F.coalesce("gone", F.lit(0)))
        digit = [F.shiftright(c, bit).bitwiseAND(F.lit(1)) for c in ("depth", "above")]
        goes = ~root & (F.col("kids") == 1) & (digit[0] == 1) & (digit[1] == 0)
        raked = raked.select(*state.columns, F.coalesce(goes, F.lit(False)).alias("goes")).checkpoint()
        chain = raked.where("goes")
        links = chain.select(F.col("x").alias("px"), F.col("y").alias("py"), *named([*UP, "above", *TOTALS], "new"))
        moved = raked.where("not goes").join(links, UP, "left")
        # A compressed node waits for the total of its child.
        waiting = moved.where("new_above is not null").select(
            F.col("px").alias("x"), F.col("py").alias("y"), *named(ID, "child"), *[F.col(f"new_{c}").alias(c) for c in TOTALS])
        child = F.col("new_above").isNotNull()
        rest = moved.select(*ID, *[F.when(child, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) for c in (*UP, "above")],
                            "depth", "kids", *TOTALS)
        done.append((leaves.select(*ID, *TOTALS), waiting))
        state = with_more(rest, summed(chain)).select(*state.columns).checkpoint()
        bit = (bit + 1) % bits
    totals = state.select(*ID, *TOTALS)
    for leaves, waiting in reversed(done):
        below = totals.select(*named(ID, "child"), *named(TOTALS, "below"))
        expanded = waiting.join(below, ["child_x", "child_y"]).select(
            *ID, *[(F.col(c) + F.col(f"below_{c}")).alias(c) for c in TOTALS])
        totals = totals.union(expanded).union(leaves).checkpoint()
    return totals


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's ids in ascending order, joined by commas.

    Ids are written out in sorted chunks all over the cluster.  One task per
    node then reads its chunks one after the other, as the digest must.
    """
    ranges = ends.repartitionByRange(*ID, "conv_id").sortWithinPartitions(*ID, "conv_id") \
        .withColumn("chunk", F.floor(F.monotonically_increasing_id() / CHUNK_IDS))
    chunks = ranges.groupBy(*ID, "chunk").agg(
        F.min("conv_id").alias("first"), F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        out = []
        for node, parts in groupby(rows, key=lambda r: r[:2]):
            sha = hashlib.sha256()
            for i, part in enumerate(parts):
                sha.update((b"," if i else b"") + part[2].encode())
            out.append((*node, sha.hexdigest()))
            if len(out) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], [*ID, "ends_sha256"])
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], [*ID, "ends_sha256"])

    return chunks.repartition(*ID).sortWithinPartitions(*ID, "first").select(*ID, "ids") \
        .mapInArrow(digest, "x bigint, y bigint, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one down.

    ``turns`` has conv_id, turn, role and text (see ``ranked_turns`` for nulls
    and ties; other columns are ignored, repeated rows are turns of their own).
    ``conversations`` (conv_id) may add some without turns.  Returns conv_id (the smallest
    member, whose turn number ``depth`` is the node's last), depth,
    parent_conv_id (null for the root), n_convs, n_children, and over the
    subtree n_leaves and saved_tokens: bytes of turns that needn't be stored or
    computed again because members share them.  ends_sha256 is the digest of
    the members that end at the node.  Without conversations there are no nodes.
    """
    checkpoint_root(turns.sparkSession)
    placed = _prefixes(ranked_turns(turns)).checkpoint()
    lengths = placed.groupBy("conv_id").agg(F.max("place").alias("place"))
    everyone = lengths.select("conv_id")
    if conversations is not None:
        everyone = everyone.union(conversations.select("conv_id").where("conv_id is not null")).distinct()
    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0") \
        .select(F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y"), F.lit(None).cast("long").alias("px"),
                F.lit(None).cast("long").alias("py"), F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs",
                F.lit(0).cast("long").alias("size"))
    below = placed.groupBy(*ID).agg(
        *[F.any_value(c).alias(c) for c in UP], F.any_value("place").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"), F.any_value("size").alias("size"))
    nodes = root.union(below.select(*root.columns))
    kids = nodes.where("px is not null").groupBy(*UP).agg(F.count("*").alias("kids")) \
        .select(F.col("px").alias("x"), F.col("py").alias("y"), "kids")
    nodes = nodes.join(kids, ID, "left").fillna(0, ["kids"]).withColumns({
        "leaves": (F.col("kids") == 0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("size")}).checkpoint()
    totals = subtree_totals(nodes)

    last = placed.join(lengths, ["conv_id", "place"]).select(*ID, "conv_id")
    turnless = everyone.join(lengths, "conv_id", "left_anti").select(
        F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y"), "conv_id")
    parents = nodes.select(F.col("x").alias("px"), F.col("y").alias("py"), F.col("conv_id").alias("parent_conv_id"))
    nobody = hashlib.sha256().hexdigest()
    return (nodes.select(*ID, *UP, "conv_id", "depth", "n_convs", "kids").join(totals, ID)
            .join(_digests(last.union(turnless)), ID, "left").join(parents, UP, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.col("kids").alias("n_children"),
                    F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(nobody)).alias("ends_sha256")))
