"""The prefix trie of conversations: which beginnings they share, and what sharing saves.

A conversation is its turns (role and text) in order. Every distinct beginning of d
turns is a node of depth d, and the conversations that begin so are its members.

Each turn is a mark of fixed length, so a conversation is a string of marks. Spark
sorts these strings over all tasks, and conversations with a common beginning become
neighbours. A task takes its rows in blocks. In each block, union-find goes through the
edges between neighbours, those with the longest common prefix (LCP) first; each merge of
two components is a branching node over the rows of both. Beginnings in between have
the same members as the node below them.

A beginning can go on in the next block. Each block then gives its share of the node,
contracted to sums, and the shares of all blocks are merged: members, children, leaves
and savings each count in exactly one block. So a beginning that very many
conversations share costs each block one row per turn of it.

Odd input: null roles and texts are empty ones; turns without a conv_id belong to no
conversation and are left out. Turns come in the order of ``turn``, null first, and equal
numbers in the order of a checksum. The turns of one conversation, 20 bytes each, must
fit into a task. Without conversations there are no nodes, not even the root.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.llm.buffers import ranges
from paymart.workspace import checkpoint_root, new_run_dir

MARK_BYTES = 20
#: Turns that a task holds at once.
BLOCK_TURNS = 1_000_000
#: Ids of one node that travel as one row.
IDS_PER_ROW = 1000

_NOTHING = sha256(b"").hexdigest()
_SHARES = "unit long, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, prefix string, parent_prefix string, ids string, ids_row long"
_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _mark() -> Column:
    """A turn's checksum and the length of its text, as 40 hex digits."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    return F.concat(F.md5(F.concat_ws(":", F.length(role), role, text)), F.lpad(F.lower(F.hex(F.length(text))), 8, "0"))


def conversation_paths(turns: DataFrame) -> DataFrame:
    """conv_id and ``path``, the marks of its turns in order, from rows of (conv_id, turn, role, text)."""
    ordered = F.sort_array(F.collect_list(F.struct("turn", _mark().alias("mark"))))
    return turns.where("conv_id is not null").groupBy("conv_id").agg(ordered["mark"].alias("path"))


def _common(marks: np.ndarray, start: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """How many turns each row has in common with the one before it; -1 for the first."""
    shorter = np.minimum(depth[1:], depth[:-1])
    place = ranges(np.zeros(len(shorter), int), shorter)
    equal = (marks[place + np.repeat(start[:-1], shorter)] == marks[place + np.repeat(start[1:], shorter)]).all(axis=1)
    common = np.zeros(len(depth), np.int64)
    some = shorter > 0
    if some.any():
        until = np.where(equal, np.repeat(shorter, shorter), place)
        common[1:][some] = np.minimum.reduceat(until, (np.cumsum(shorter) - shorter)[some])
    common[0] = -1
    return common


def _merge_neighbours(depth: np.ndarray, common: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Rows (depth, first, last, least id, parent, children) of the trie over distinct, sorted
    conversations: these themselves, followed by the branching nodes."""
    n = len(depth)
    depths, first, last, ids = depth.tolist(), list(range(n)), list(range(n)), least.tolist()
    parent, children = [-1] * n, [0] * n
    into, top = list(range(n)), list(range(n))  # a component is known by its first row
    edges = np.argsort(-common[1:], kind="stable") + 1
    for i, d in zip(edges.tolist(), common[edges].tolist()):
        left = i - 1
        while into[left] != left:
            into[left] = into[into[left]]
            left = into[left]
        node, right = top[left], top[i]
        if depths[node] > d:
            parent[node] = len(depths)
            for values, value in ((depths, d), (first, first[node]), (last, last[node]), (ids, ids[node]), (parent, -1), (children, 1)):
                values.append(value)
            node = top[left] = parent[node]
        parent[right], into[i] = node, left
        last[node], ids[node] = last[right], min(ids[node], ids[right])
        children[node] += 1
    return np.array([depths, first, last, ids, parent, children], np.int64)


def _digests(marks: np.ndarray, depth: int) -> list[str]:
    """Checksums of the first 0, 1, ... ``depth`` turns of a conversation."""
    whole, found = md5(), []
    for mark in [b"", *(m.tobytes() for m in marks[:depth])]:
        whole.update(mark)
        found.append(whole.hexdigest())
    return found


def _block_nodes(unit: int, keys: pa.Array, ids: np.ndarray, before: int, after: int) -> Iterator[pa.RecordBatch]:
    """The nodes of one block of sorted rows, which has ``before`` and ``after`` turns in
    common with the rows next to it (-1: there is none)."""
    size = np.asarray(keys.cast(pa.large_binary()).buffers()[1]).view(np.int64)[keys.offset : keys.offset + len(keys) + 1]
    data = keys.cast(pa.large_binary()).buffers()[2]
    raw = np.frombuffer(data, np.uint8)[size[0] : size[-1]] if data and data.size else np.zeros(0, np.uint8)
    marks = raw.reshape(-1, MARK_BYTES)
    chars = np.concatenate(([0], np.cumsum(marks[:, 16:].copy().view(">u4").ravel().astype(np.int64))))
    start, depth = (size[:-1] - size[0]) // MARK_BYTES, np.diff(size) // MARK_BYTES
    marks = marks.view(np.uint32)
    common = _common(marks, start, depth)

    # Equal conversations become one, with the smallest id first.
    rows = np.flatnonzero((common != depth) | (common != np.append(-1, depth[:-1])))
    bounds = np.append(rows, len(keys))
    start, depth, common, times = start[rows], depth[rows], common[rows], np.diff(bounds)
    node_depth, first, last, least, parent, children = _merge_neighbours(depth, common, ids[rows])
    common[0] = before
    follows = np.append(common[1:], after)

    def sums(values: np.ndarray) -> np.ndarray:
        return np.concatenate(([0], np.cumsum(values)))

    def text(row: np.ndarray, turns: np.ndarray) -> np.ndarray:
        return chars[start[row] + np.maximum(turns, 0)] - chars[start[row]]

    every = np.arange(len(rows))
    members, leaves = sums(times), sums(follows < depth)
    all_text, new_text = sums(times * text(every, depth)), sums(text(every, depth) - text(every, common))

    # One row for each depth from below a node's parent down to the node itself.
    above = np.where(parent >= 0, node_depth[parent], -1)
    v = np.repeat(np.arange(len(node_depth)), node_depth - above)
    d = ranges(above + 1, node_depth - above)
    a, z, own = first[v], last[v], d == node_depth[v]
    n = members[z + 1] - members[a]
    saved = all_text[z + 1] - all_text[a] - n * text(a, d - 1) - (new_text[z + 1] - new_text[a + 1]) - (text(a, depth[a]) - text(a, np.maximum(common[a], d - 1)))
    up = np.where(d > above[v] + 1, v, parent[v])

    # Other blocks share the beginnings that the first and last row have in common with them.
    opened = ((a == 0) & (d <= before)) | ((z == len(rows) - 1) & (d <= after))
    ends = np.full(len(v), _NOTHING, object)
    here, parts = np.flatnonzero(own & (v < len(rows))), []
    for i, row in zip(here.tolist(), v[here].tolist()):
        listed = ids[bounds[row] : bounds[row + 1]]
        if opened[i]:
            parts += [(i, j, ",".join(map(str, listed[j : j + IDS_PER_ROW].tolist()))) for j in range(0, len(listed), IDS_PER_ROW)]
        else:
            ends[i] = sha256(",".join(map(str, listed.tolist())).encode()).hexdigest()
    prefix, parent_prefix = np.full(len(v), None, object), np.full(len(v), None, object)
    for row, deepest in ((0, before), (len(rows) - 1, after)):
        known = _digests(marks[start[row] :], max(deepest, 0))
        for target, node, at in ((prefix, v, d), (parent_prefix, up, d - 1)):
            for i in np.flatnonzero((first[node] <= row) & (last[node] >= row) & (at >= 0) & (at <= deepest)).tolist():
                target[i] = known[at[i]]

    root = pa.array(d == 0)
    none = pa.scalar(None, pa.int64())
    columns = {
        "unit": pa.array(np.full(len(v), unit)),
        "depth": pa.array(d),
        "conv_id": pa.array(least[v]),
        "parent_conv_id": pa.compute.if_else(root, none, pa.array(least[up])),
        "n_convs": pa.array(n),
        "n_children": pa.array(np.where(own, children[v], 1) - ((a == 0) & (before > d))),
        "n_leaves": pa.array(leaves[z + 1] - leaves[a]),
        "saved_tokens": pa.array(saved),
        "ends_sha256": pa.array(ends, pa.string()),
        "prefix": pa.array(prefix, pa.string()),
        "parent_prefix": pa.array(parent_prefix, pa.string()),
        "ids": pa.nulls(len(v), pa.string()),
        "ids_row": pa.nulls(len(v), pa.int64()),
    }
    yield pa.RecordBatch.from_pydict(columns)
    if parts:
        fields = [pa.field(name, column.type) for name, column in columns.items()]
        yield pa.RecordBatch.from_pylist([{"unit": unit, "prefix": prefix[i], "ids": text, "ids_row": j} for i, j, text in parts], pa.schema(fields))


def _boundaries(rows: DataFrame) -> dict[int, tuple[int, int]]:
    """For each task's rows, the turns that its first and last one share with those next to them."""
    ends = rows.groupBy(F.spark_partition_id().alias("part")).agg(F.min("path").alias("low"), F.max("path").alias("high"))
    found: dict[int, tuple[int, int]] = {}
    part, high = -1, b""
    for row in ends.orderBy("part").toLocalIterator():
        common = -1
        if part >= 0:
            pairs = zip(range(0, min(len(high), len(row["low"])), MARK_BYTES))
            common = next((i // MARK_BYTES for (i,) in pairs if high[i : i + MARK_BYTES] != row["low"][i : i + MARK_BYTES]), min(len(high), len(row["low"])) // MARK_BYTES)
            found[part] = (found[part][0], common)
        part, high = row["part"], row["high"]
        found[part] = (common, -1)
    return found


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The checksum of each node's ids, which arrive in order."""
    node, whole = None, sha256()
    for batch in batches:
        done = []
        for prefix, ids in zip(batch.column("prefix").to_pylist(), batch.column("ids").to_pylist()):
            if prefix == node:
                whole.update(b",")
            else:
                if node is not None:
                    done.append((node, whole.hexdigest()))
                node, whole = prefix, sha256()
            whole.update(ids.encode())
        yield pa.RecordBatch.from_pydict({"prefix": pa.array([p for p, _ in done], pa.string()), "ends": pa.array([e for _, e in done], pa.string())})
    if node is not None:
        yield pa.RecordBatch.from_pydict({"prefix": [node], "ends": [whole.hexdigest()]})


def shared_beginnings(conversations: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """The trie's nodes, from conversations as conv_id and ``path``, the marks of their turns.

    conv_id is a node's smallest member and, with ``depth``, its key; parent_conv_id is the
    parent's. n_convs counts members, n_children children, n_leaves the childless nodes from here
    on. saved_tokens is what storing each beginning once saves from here on, in characters of
    the turns' texts. ends_sha256 is a checksum of the ids of members that end here.
    """
    spark = conversations.sparkSession
    checkpoint_root(spark)
    keys = conversations.select("conv_id", F.unhex(F.array_join("path", "")).alias("path"))
    rows = keys.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").checkpoint()
    shared = spark.sparkContext.broadcast(_boundaries(rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        before, last = shared.value.get(part, (-1, -1))
        unit, held, turns = part << 24, [], 0
        for batch in batches:
            if turns >= block_turns:
                block = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                pair = pa.concat_arrays([block.column("path")[-1:], batch.column("path")[:1]]).to_pylist()
                same = np.frombuffer(pair[0][: len(pair[1])], np.uint8) != np.frombuffer(pair[1][: len(pair[0])], np.uint8)
                after = int(same.argmax() if same.any() else len(same)) // MARK_BYTES
                yield from _block_nodes(unit, block.column("path"), np.asarray(block.column("conv_id")), before, after)
                before, unit, held, turns = after, unit + 1, [], 0
            if batch.num_rows:
                held.append(batch)
                turns += sum(map(len, batch.column("path").to_pylist())) // MARK_BYTES + 1
        if held:
            block = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            yield from _block_nodes(unit, block.column("path"), np.asarray(block.column("conv_id")), before, last)

    folder = new_run_dir(spark, "beginnings")
    rows.select("path", "conv_id").mapInArrow(run, _SHARES).write.parquet(folder)
    shares = spark.read.parquet(folder)
    whole, opened = shares.where("prefix is null"), shares.where("prefix is not null")

    ids = opened.where("ids is not null").repartition("prefix").sortWithinPartitions("prefix", "unit", "ids_row")
    ends = ids.select("prefix", "ids").mapInArrow(_join_ids, "prefix string, ends string")
    added = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = opened.groupBy("prefix").agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_prefix").alias("parent_prefix"), *added)
    names = merged.select(F.col("prefix").alias("parent_prefix"), F.col("conv_id").alias("parent_conv_id"))
    across = merged.join(names, "parent_prefix", "left").join(ends, "prefix", "left").withColumn("ends_sha256", F.coalesce("ends", F.lit(_NOTHING)))

    # Nodes right below one that other blocks share take its id from the merged nodes.
    known = opened.where("depth is not null").join(merged.select("prefix", F.col("conv_id").alias("merged_id")), "prefix").select("unit", F.col("prefix").alias("parent_prefix"), "merged_id")
    below = whole.where("parent_prefix is not null").join(known, ["unit", "parent_prefix"]).withColumn("parent_conv_id", F.col("merged_id"))
    return whole.where("parent_prefix is null").select(_COLUMNS).unionByName(below.select(_COLUMNS)).unionByName(across.select(_COLUMNS))
