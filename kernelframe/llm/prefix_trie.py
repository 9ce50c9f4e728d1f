"""The tree of conversation prefixes, built from bitmaps of who says what at which turn."""

from __future__ import annotations

import hashlib
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kernelframe.llm.common import Scratch

# Conversations per shard, which is the width of its bitmaps, and turns after
# which a shard is closed.
SHARD_CONVERSATIONS, SHARD_TURNS = 2048, 100_000
# Turns of one conversation that a shard takes; longer ones go on in others.
SECTION = 16_384

NODES = pa.schema([("section", pa.int64()), ("shard", pa.int64()), ("nth", pa.int64()), ("size", pa.int64()),
                   ("k1", pa.int64()), ("k2", pa.int64()), ("p1", pa.int64()), ("p2", pa.int64()), ("depth", pa.int64()),
                   ("bytes", pa.int64()), ("members", pa.int64()), ("first", pa.int64()), ("ends", pa.list_(pa.int64()))])
NODE_COLUMNS = ("section long, shard long, nth long, size long, k1 long, k2 long, p1 long, p2 long, depth long, "
                "bytes long, members long, first long, ends array<long>")


def number_turns(turns: DataFrame, conversations: DataFrame | None, section: int) -> DataFrame:
    """One narrow row per turn: its position, a 128-bit digest of position, role and text, and whether it is the last.

    The first turn of a section also carries the digests of all turns before
    it, combined.  A conversation without turns has one row at position -1.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    by_pos = Window.partitionBy("conv_id").orderBy("pos")
    before = by_pos.rowsBetween(Window.unboundedPreceding, -1)
    digest = lambda seed: F.xxhash64(F.lit(seed), "pos", "role", "text")
    text = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    rows = turns.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long"), "turn", text("role"), text("text"))
    placed = rows.withColumn("pos", F.row_number().over(order).cast("long") - 1).select(
        "conv_id", "pos", digest(1).alias("h1"), digest(2).alias("h2"), F.octet_length("text").cast("long").alias("bytes"))
    opening = F.col("pos") % section == 0
    so_far = lambda h: F.when(opening, F.coalesce(F.bit_xor(h).over(before), F.lit(0))).otherwise(0).cast("long")
    numbered = placed.select(
        F.floor(F.col("pos") / section).cast("long").alias("section"), "conv_id", "pos", "h1", "h2", "bytes",
        F.lead("pos").over(by_pos).isNull().alias("last"), so_far("h1").alias("s1"), so_far("h2").alias("s2"))
    if conversations is None:
        return numbered
    silent = conversations.select(F.col("conv_id").cast("long")).where(F.col("conv_id").isNotNull()).distinct().join(
        numbered.where("pos = 0").select("conv_id"), "conv_id", "left_anti")
    zero = F.lit(0).cast("long")
    return numbered.unionByName(silent.select(
        zero.alias("section"), "conv_id", F.lit(-1).cast("long").alias("pos"), *[zero.alias(c) for c in ("h1", "h2", "bytes")],
        F.lit(True).alias("last"), zero.alias("s1"), zero.alias("s2")))


def shard_tree(conversations: list[tuple[int, list[tuple]]]) -> list[tuple]:
    """Nodes of one shard's prefixes in depth-first order.

    ``postings`` maps each (position, turn) to the bitmap of conversations
    that have it.  A node is the bitmap of its members; its children are the
    intersections with the postings of its members' next turns.  Members are
    numbered by id, so the lowest bit is the smallest.
    """
    section, start = conversations[0][1][0][0], max(conversations[0][1][0][2], 0)
    postings: dict[tuple, int] = {}
    roots: dict[tuple, int] = {}
    over: dict[int, int] = {}
    ended: dict[int, int] = {}
    paths = []
    for i, (_, rows) in enumerate(conversations):
        mark = 1 << i
        path = [(r[2], r[3], r[4], r[5]) for r in rows if r[2] >= 0]
        paths.append(path)
        for turn in path:
            postings[turn] = postings.get(turn, 0) | mark
        roots[rows[0][7:9]] = roots.get(rows[0][7:9], 0) | mark
        depth = start + len(path)
        over[depth] = over.get(depth, 0) | mark
        if rows[-1][6]:
            ended[depth] = ended.get(depth, 0) | mark

    nodes, parents = [], []
    stack = [(members, start, *key, None, None, 0, -1) for key, members in roots.items()]
    while stack:
        members, depth, k1, k2, p1, p2, n_bytes, parent = stack.pop()
        nth = len(nodes)
        nodes.append([section, conversations[0][0], nth, 1, k1, k2, p1, p2, depth, n_bytes, members.bit_count(),
                      conversations[_lowest(members)][0], [conversations[i][0] for i in _bits(members & ended.get(depth, 0))]])
        parents.append(parent)
        going_on = members & ~over.get(depth, 0)
        while going_on:
            turn = paths[_lowest(going_on)][depth - start]
            child = members & postings[turn]
            going_on &= ~child
            stack.append((child, depth + 1, k1 ^ turn[1], k2 ^ turn[2], k1, k2, turn[3], nth))
    for nth in range(len(nodes) - 1, -1, -1):
        if parents[nth] >= 0:
            nodes[parents[nth]][3] += nodes[nth][3]
    # Where a later section starts, the node itself is one of the section before.
    return [node for node in nodes if section == 0 or node[8] > start]


def _lowest(bitmap: int) -> int:
    return (bitmap & -bitmap).bit_length() - 1


def _bits(bitmap: int):
    while bitmap:
        yield _lowest(bitmap)
        bitmap &= bitmap - 1


def _shards(batches):
    """Cut rows sorted by section, conversation and position into shards, and return their nodes."""
    def nodes(shard):
        columns = list(zip(*shard_tree(shard)))
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, NODES)], schema=NODES)

    shard, n_rows = [], 0
    for row in chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches):
        if not shard or shard[-1][0] != row[1] or shard[-1][1][0][0] != row[0]:
            if shard and (len(shard) >= SHARD_CONVERSATIONS or n_rows >= SHARD_TURNS or shard[-1][1][0][0] != row[0]):
                yield nodes(shard)
                shard, n_rows = [], 0
            shard.append((row[1], []))
        shard[-1][1].append(row)
        n_rows += 1
    if shard:
        yield nodes(shard)


def _digest_ends(batches):
    """SHA-256 of each node's comma-joined ids, which arrive in order over any number of rows."""
    done, current, sha = [], None, None
    for row in chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches):
        if row[:2] != current:
            if current:
                done.append((*current, sha.hexdigest()))
            current, sha = row[:2], hashlib.sha256()
        else:
            sha.update(b",")
        sha.update(",".join(map(str, row[3])).encode())
        if len(done) >= 10_000:
            yield _digests(done)
            done = []
    if current:
        done.append((*current, sha.hexdigest()))
    yield _digests(done)


def _digests(rows) -> pa.RecordBatch:
    k1, k2, sha = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(k1, pa.int64()), pa.array(k2, pa.int64()), pa.array(sha, pa.string())],
                                      ["k1", "k2", "ends_sha256"])


def _subtree_sums(batches):
    """Sums over each node's subtree; a shard's nodes arrive in depth-first order."""
    def sums(rows):
        k1, k2, size, saved, leaves = (np.array(c, np.int64) for c in zip(*(r[3:] for r in rows)))
        at = np.arange(len(rows))
        running = [np.concatenate([[0], np.cumsum(c)]) for c in (saved, leaves)]
        return pa.RecordBatch.from_arrays([pa.array(k1), pa.array(k2), *(pa.array(c[at + size] - c[at]) for c in running)],
                                          ["k1", "k2", "saved_tokens", "n_leaves"])

    shard = []
    for row in chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches):
        if shard and shard[-1][:2] != row[:2]:
            yield sums(shard)
            shard = []
        shard.append(row)
    if shard:
        yield sums(shard)


def _sorted_tasks(df: DataFrame, spread: list[str], order: list[str]) -> DataFrame:
    return df.repartition(*spread).sortWithinPartitions(*order)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, section: int = SECTION) -> DataFrame:
    """Every distinct beginning of the conversations as a node of one tree.

    ``turns`` has (conv_id, turn, role, text); a conversation's turns are
    ordered by turn, null first, and a null role or text counts as empty.
    Turns that share a number are ordered by role and text, and repeated rows
    are repeated turns.  ``conversations`` may name ids that have no turns.
    Rows without an id belong to no conversation.

    Returns per node: conv_id, its smallest member; depth, its number of
    turns (0: the root, which all share); parent_conv_id; n_convs, its
    members; n_children; n_leaves, the childless nodes below it or itself;
    saved_tokens, the bytes that needn't be processed again below it if each
    prefix is processed once; and ends_sha256, a digest of the ids of
    conversations that end there.

    Conversations are cut into shards by ranges of ids, and each shard builds
    its own tree.  Nodes of equal digest are then one node: members add up, and
    what may count once, such as a node's own text, counts where its smallest
    member is.  A shard holds a bounded number of turns, as long conversations
    are cut into sections, each continuing where the one before ended.
    """
    scratch = Scratch(turns.sparkSession, "prefix-trie")
    rows = scratch.save(number_turns(turns, conversations, section), "turns")
    sharded = rows.repartitionByRange("section", "conv_id").sortWithinPartitions("section", "conv_id", "pos")
    nodes = scratch.save(sharded.mapInArrow(_shards, NODE_COLUMNS), "nodes")

    key = ["k1", "k2"]
    merged = scratch.save(nodes.groupBy(*key).agg(
        F.min("first").alias("conv_id"), F.first("depth").alias("depth"), F.first("p1").alias("p1"), F.first("p2").alias("p2"),
        F.first("bytes").alias("bytes"), F.sum("members").alias("n_convs")), "merged")
    children = merged.where(F.col("p1").isNotNull()).groupBy(F.col("p1").alias("k1"), F.col("p2").alias("k2")).agg(
        F.count("*").alias("n_children"))
    tree = scratch.save(merged.join(children, key, "left").na.fill(0, ["n_children"]), "tree")

    later = _later_sections(rows, tree, section)
    weights = tree.join(later, key, "left").select(
        *key, "conv_id", F.coalesce("later_saved", F.lit(0)).alias("later_saved"),
        (F.coalesce("later_leaves", F.lit(0)) + (F.col("n_children") == 0).cast("long")).alias("leaves"))
    once = F.col("first") == F.col("conv_id")
    own = lambda c: F.when(once, c).otherwise(0)
    weighted = nodes.drop("ends").join(weights, key).select(
        "section", "shard", "nth", *key, "size",
        (F.col("bytes") * F.col("members") + own(F.col("later_saved") - F.col("bytes"))).cast("long").alias("saved"),
        own(F.col("leaves")).cast("long").alias("leaves"))
    sums = _sorted_tasks(weighted, ["section", "shard"], ["section", "shard", "nth"]).mapInArrow(
        _subtree_sums, "k1 long, k2 long, saved_tokens long, n_leaves long").groupBy(*key).agg(
        F.sum("saved_tokens").alias("saved_tokens"), F.sum("n_leaves").alias("n_leaves"))
    ends = _sorted_tasks(nodes.where(F.size("ends") > 0).select(*key, "shard", "ends"), key, [*key, "shard"]).mapInArrow(
        _digest_ends, "k1 long, k2 long, ends_sha256 string")

    parents = tree.select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    return tree.join(sums, key).join(ends, key, "left").join(parents, ["p1", "p2"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))


def _later_sections(rows: DataFrame, tree: DataFrame, section: int) -> DataFrame:
    """What lies below the nodes at which a section ends, in the sections after it.

    A conversation saves the bytes of its turns except for the nodes whose
    smallest member it is.  Summed over a node's members, from the next
    section to each one's end, that is what the node's subtree adds there.
    """
    starts = rows.where((F.col("section") > 0) & (F.col("pos") % section == 0)).select(
        "conv_id", "section", F.col("s1").alias("k1"), F.col("s2").alias("k2"))
    spoken = rows.where("section > 0").groupBy("conv_id", "section").agg(F.sum("bytes").alias("bytes"))
    owned = tree.where(F.col("depth") > section).groupBy("conv_id", F.floor((F.col("depth") - 1) / section).alias("section")).agg(
        F.sum("bytes").alias("own"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    onwards = Window.partitionBy("conv_id").orderBy(F.desc("section"))
    none = F.lit(0)
    return starts.join(spoken, ["conv_id", "section"]).join(owned, ["conv_id", "section"], "left").select(
        "k1", "k2", F.sum(F.col("bytes") - F.coalesce("own", none)).over(onwards).alias("saved"),
        F.sum(F.coalesce("leaves", none)).over(onwards).alias("leaves")).groupBy("k1", "k2").agg(
        F.sum("saved").alias("later_saved"), F.sum("leaves").alias("later_leaves"))
