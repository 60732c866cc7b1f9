"""The tree of shared beginnings of conversations, with totals over every branch.

A node stands for a distinct sequence of first turns, so conversations that
begin alike share nodes and their common turns need to be processed only once.
Totals over branches come from a centroid decomposition of the parent edges:
each round splits every component at the node that halves it, adds the total of
the part cut off to the nodes between that centroid and the component's top,
and goes on with the parts. The number of rounds grows with the logarithm of
the number of nodes, even for one conversation of millions of turns.

A node is named by the smallest id of the conversations that go through it and
its depth. The nodes that bear a conversation's own id are the end of its path;
what lies above them is shared with a conversation of a smaller id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpair.llm.components import brief_shuffles, stored
from riskpair.llm.textbytes import GOLDEN, mix, powers

WORD = r"[^\x20\x09-\x0D]+"

NODE = ["conv_id", "depth"]


def number_turns(turns: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Each turn's place in its conversation: conv_id, depth (from 1), the columns named in `keep`, words, and two hashes of the conversation up to the turn.

    Turns are ordered by turn (null first), then role and text; null roles and
    texts are empty. Rows without a conv_id are left out. Rows are sorted over
    all tasks, so a conversation may span many of them; each task numbers its
    rows, and what earlier tasks have of its first conversation is added after.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    order = ["conv_id", "turn", "role", "text"]
    rows = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), "turn", text("role"), text("text"))
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", F.spark_partition_id().alias("part"), F.xxhash64("role", "text").alias("one"), F.xxhash64(F.lit(1), "role", "text").alias("two"),
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"), *keep,
    )
    names = ["conv_id", "depth", "one", "two", "part", "words", *keep]
    kind = "conv_id long, depth long, one long, two long, part int, words long" + "".join(f", {x} string" for x in keep)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, count, sums = None, 0, np.zeros(2, np.uint64)
        for batch in batches:
            if not batch.num_rows:
                continue
            conv = batch.column("conv_id").to_numpy()
            start = np.flatnonzero(np.r_[True, conv[1:] != conv[:-1]])
            run = np.repeat(np.arange(len(start)), np.diff(np.r_[start, len(conv)]))
            if conv[0] != last:
                count, sums = 0, np.zeros(2, np.uint64)
            depth = np.arange(len(conv)) - start[run] + 1
            hashes = []
            for i, name in enumerate(("one", "two")):
                terms = mix(batch.column(name).to_numpy().view(np.uint64)) * powers(len(conv) + 1)[0][depth]
                terms[run == 0] *= np.uint64(pow(int(GOLDEN), count, 1 << 64))
                sofar = np.cumsum(terms)
                sofar -= (sofar[start] - terms[start])[run]
                sofar[run == 0] += sums[i]
                hashes.append(sofar)
            depth[run == 0] += count
            last, count, sums = conv[-1], int(depth[-1]), np.array([x[-1] for x in hashes])
            columns = [batch.column("conv_id"), pa.array(depth), *(pa.array(x.view(np.int64)) for x in hashes), *(batch.column(x) for x in names[4:])]
            yield pa.RecordBatch.from_arrays(columns, names)

    rows = stored(rows.mapInArrow(number, kind), "turns")
    ends = rows.groupBy("part").agg(F.min("conv_id").alias("first"), F.max(F.struct("conv_id", "depth", "one", "two")).alias("last"))
    before = earlier_turns(ends.orderBy("part").collect())  # a row for each task

    def add_earlier(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            conv, part, depth = (batch.column(x).to_numpy() for x in ("conv_id", "part", "depth"))
            depth, hashes = depth.copy(), [batch.column(x).to_numpy().view(np.uint64).copy() for x in ("one", "two")]
            for p in np.unique(part).tolist():
                if p in before:
                    own, count, *sums = before[p]
                    later = (part == p) & (conv == own)
                    depth[later] += count
                    for x, s in zip(hashes, sums):
                        x[later] = x[later] * np.uint64(pow(int(GOLDEN), count, 1 << 64)) + np.uint64(s)
            columns = [batch.column("conv_id"), pa.array(depth), *(pa.array(x.view(np.int64)) for x in hashes), *(batch.column(x) for x in names[5:])]
            yield pa.RecordBatch.from_arrays(columns, names[:4] + names[5:])

    return rows.mapInArrow(add_earlier, kind.replace(", part int", ""))


def earlier_turns(ends: list) -> dict[int, tuple[int, int, int, int]]:
    """For each task whose first conversation began in an earlier one: that conversation, its turns so far and their hashes."""
    out, sofar = {}, None
    for part, first, (conv, count, one, two) in ends:
        if sofar and sofar[0] == first:
            out[part] = sofar
            if conv == first:
                shift = pow(int(GOLDEN), sofar[1], 1 << 64)
                one, two = (s + x * shift for s, x in zip(sofar[2:], (one, two)))
                count += sofar[1]
        sofar = conv, count, one % (1 << 64), two % (1 << 64)
    return out


def listed_ids(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids in column `member`, ascending and comma-joined, for each node.

    Tasks join the ids of their range into long pieces, so that even a node at
    which most conversations end reaches its last task as a few rows.
    """
    order = [*NODE, "member"]
    names = [*NODE, "first", "piece"]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            conv, depth, member = (batch.column(x).to_numpy() for x in order)
            start = np.flatnonzero(np.r_[True, (conv[1:] != conv[:-1]) | (depth[1:] != depth[:-1])][: len(conv)])
            text = member.astype(str).tolist()
            pieces = [",".join(text[a:b]) for a, b in zip(start.tolist(), [*start[1:].tolist(), len(text)])]
            yield pa.RecordBatch.from_arrays([pa.array(x[start]) for x in (conv, depth, member)] + [pa.array(pieces, pa.string())], names)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, out = None, None, []

        def rows() -> pa.RecordBatch:
            kinds = (pa.int64(), pa.int64(), pa.string())
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], kind) for i, kind in enumerate(kinds)], [*NODE, "ends_sha256"])

        for batch in batches:
            for conv, depth, piece in zip(*(batch.column(x).to_pylist() for x in (*NODE, "piece"))):
                if (conv, depth) == node:
                    state.update(b"," + piece.encode())
                    continue
                if node:
                    out.append((*node, state.hexdigest()))
                node, state = (conv, depth), hashlib.sha256(piece.encode())
            yield rows()
            out = []
        if node:
            out = [(*node, state.hexdigest())]
            yield rows()

    pieces = ends.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(join, "conv_id long, depth long, first long, piece string")
    return pieces.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInArrow(digest, "conv_id long, depth long, ends_sha256 string")


def branch_totals(nodes: DataFrame, shared: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sums of the measures over each node and all below it, by centroid decomposition: conv_id, depth and the measures.

    `nodes` has conv_id, depth, size (nodes in the branch), start (the first
    depth at which conv_id names a node) and up (the name of the node above
    that). `shared` names the nodes of a conversation before its start: member,
    at (the depth), conv_id and above (the name of the node above).
    """
    top = ["top_id", "top_depth"]
    root = nodes.agg(F.min("conv_id").alias("top_id"), F.lit(0).cast("long").alias("top_depth"))
    left = stored(nodes.select(*NODE, "size", "start", "up", *measures, *(F.lit(0).cast("long").alias(f"got_{x}") for x in measures)).join(F.broadcast(root)), "branches")
    done = []
    while not left.isEmpty():
        whole = left.groupBy(*top).agg(F.max("size").alias("whole"))
        # Nodes with over half of a component below them form a path from its top; the last one is the centroid.
        centre = left.join(whole, top).where("2 * size > whole").groupBy(*top).agg(F.max("whole").alias("whole"), F.min(F.struct("size", *NODE)).alias("centre"))
        cut = left.join(centre, top).withColumn("at", F.when((F.col("depth") > F.col("centre.depth")) & (F.col("centre.depth") + 1 < F.col("start")), F.col("centre.depth") + 1))
        # The node on the way up from each node that lies just below the centroid's depth, and the one above it.
        on_way = shared.select(F.col("member").alias("conv_id"), "at", F.col("conv_id").alias("child"), "above")
        cut = cut.join(on_way, ["conv_id", "at"], "left").withColumns({
            "child": F.coalesce("child", "conv_id"),
            "above": F.coalesce("above", F.when(F.col("centre.depth") + 1 == F.col("start"), F.col("up")).otherwise(F.col("conv_id"))),
            "is_centre": (F.col("conv_id") == F.col("centre.conv_id")) & (F.col("depth") == F.col("centre.depth")),
        }).withColumn("below", (F.col("depth") > F.col("centre.depth")) & (F.col("above") == F.col("centre.conv_id")))
        cut = stored(cut.drop("at", "above"), "branches-cut")
        totals = cut.where("below OR is_centre").groupBy(*top).agg(*(F.sum(x).alias(f"cut_{x}") for x in measures))
        path = (2 * F.col("size") > F.col("whole")) & ~F.col("below")
        left = cut.join(totals, top).select(
            *NODE, "start", "up", *measures, "is_centre",
            F.when(path & ~F.col("is_centre"), F.col("size") - F.col("centre.size")).otherwise(F.col("size")).alias("size"),
            *(F.when(path, F.col(f"got_{x}") + F.col(f"cut_{x}")).otherwise(F.col(f"got_{x}")).alias(f"got_{x}") for x in measures),
            F.when(F.col("below"), F.col("child")).otherwise(F.col("top_id")).alias("top_id"),
            F.when(F.col("below"), F.col("centre.depth") + 1).otherwise(F.col("top_depth")).alias("top_depth"),
        )
        left = stored(left, "branches")
        done.append(left.where("is_centre").select(*NODE, *(F.col(f"got_{x}").alias(x) for x in measures)))
        left = left.where("NOT is_centre").drop("is_centre")
    return reduce(DataFrame.unionAll, done)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree of shared beginnings: a row for each distinct sequence of first turns.

    `turns` has conv_id, turn, role and text, ordered as number_turns() does;
    `conversations` (conv_id) may name further ones that have no turn. The root
    is the empty sequence, which all conversations share.

    Returns conv_id (the smallest of the conversations that begin so), depth,
    parent_conv_id (the parent's conv_id; null at the root), n_convs, n_children,
    n_leaves (childless nodes in the branch, itself included), saved_tokens
    (words that needn't be processed again: over the branch, each node's
    conversations but one times the words of its last turn) and ends_sha256
    (hash of the ids of the conversations that end there, ascending and
    comma-joined). Other columns are ignored, equal turns are turns of their own,
    rows without a conv_id are left out, and no conversation gives no row.
    """
    with brief_shuffles(turns.sparkSession):
        rows = stored(number_turns(turns), "numbered-turns")
        ids = rows.select("conv_id")
        if conversations is not None:
            ids = ids.unionAll(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")))
        ids = stored(ids.distinct(), "conversations")
        root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n")).first()
        if not root.n:
            schema = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
            return turns.sparkSession.createDataFrame([], schema)

        key = ["depth", "one", "two"]
        names = rows.groupBy(*key).agg(F.min("conv_id").alias("name"))
        paths = stored(rows.join(names, key).select(F.col("conv_id").alias("member"), "depth", F.col("name").alias("conv_id"), "words"), "paths")
        own = F.col("member") == F.col("conv_id")
        spans = paths.groupBy("member").agg(F.max("depth").alias("length"), F.min(F.when(own, F.col("depth"))).alias("start"))
        above = paths.select("member", (F.col("depth") + 1).alias("start"), F.col("conv_id").alias("up"))
        spans = stored(spans.join(above, ["member", "start"], "left").withColumn("up", F.coalesce("up", F.lit(root.conv_id))), "spans")

        # A member of a branch has all its own nodes within it, so they add up to the branch's size.
        nodes_of = F.when(own, F.col("length") - F.col("depth") + 1).otherwise(F.coalesce(F.col("length") - F.col("start") + 1, F.lit(0)))
        of_own = lambda x: F.max(F.when(own, F.col(x))).alias(x)
        nodes = paths.join(spans, "member").groupBy(*NODE).agg(F.count("*").alias("n_convs"), F.sum(nodes_of).alias("size"), *map(of_own, ("words", "start", "up")))
        nodes = nodes.withColumn("parent_conv_id", F.when(F.col("depth") == F.col("start"), F.col("up")).otherwise(F.col("conv_id")))
        nodes = stored(nodes, "nodes")
        top = nodes.agg(
            F.lit(root.conv_id).alias("conv_id"), F.lit(0).cast("long").alias("depth"), F.lit(root.n).alias("n_convs"), (F.count("*") + 1).alias("size"),
            F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("start"), F.lit(None).cast("long").alias("up"), F.lit(None).cast("long").alias("parent_conv_id"),
        )
        children = nodes.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
        nodes = nodes.unionByName(top).join(children, NODE, "left").fillna(0, "n_children")
        nodes = stored(nodes.withColumns({"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("words")}), "nodes")

        upper = spans.select(F.col("member").alias("conv_id"), "start", "up")
        shared = paths.where(~own).join(upper, "conv_id").select(
            "member", F.col("depth").alias("at"), "conv_id", F.when(F.col("depth") == F.col("start"), F.col("up")).otherwise(F.col("conv_id")).alias("above")
        )
        totals = branch_totals(nodes, stored(shared, "shared"), ["n_leaves", "saved_tokens"])

        last = spans.select("member", F.col("length").alias("depth"))
        ends = paths.join(last, ["member", "depth"]).select(*NODE, "member")
        turnless = ids.join(spans, ids["conv_id"] == spans["member"], "left_anti").select(F.lit(root.conv_id).alias("conv_id"), F.lit(0).cast("long").alias("depth"), F.col("conv_id").alias("member"))
        digests = stored(listed_ids(ends.unionAll(turnless)), "ends")
    return nodes.drop("n_leaves", "saved_tokens").join(totals, NODE).join(digests, NODE, "left").select(
        *NODE, "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")
    )
