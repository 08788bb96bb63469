"""The prefix trie of conversations: which beginnings they share, and what caching them saves.

A conversation is the path of its turns' digests.  Paths are sorted, and the number of
turns that two neighbours share (their longest common prefix, LCP) is an edge between
them.  Taking the edges in descending depth, union-find merges components, and every
merge creates the branching node at that depth; stretches without a branch are
written out from the paths.

This happens in runs of bounded size, spread over all tasks.  What lies between a run's
first and last path is complete there.  The nodes on those two paths may go on in
the neighbouring runs: the run's forest is contracted to them, with sums in place of
all that hangs below, and they are the next level's paths.  Each level is a small
part of the one before; the last fits one run.  So a beginning that most conversations share
never gathers them in a task, and neither does a conversation that occurs many times.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.llm.steps import write_step
from tickstream.session import work_dir

RUN_PATHS = 1 << 16
RUN_BYTES = 64 << 20
DIGEST = 16
NOBODY = hashlib.sha256(b"").hexdigest()
_NO_ID = np.iinfo(np.int64).max
_WORD = r"[^\x20\x09-\x0D]+"

_PATH = "path binary, words array<int>"
#: Sums carried by a path: conversations at or below it that no deeper path of the level holds.
_OWN = "conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_LEVEL = f"run long, slot int, open boolean, depth int, parent_slot int, parent_conv_id long, {_PATH}, {_OWN}"
_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each conversation as ``path`` (16 bytes a turn) and ``words`` (of each turn's text)."""
    role, text = (F.coalesce(turns[c].cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select(turns["conv_id"].cast("long").alias("conv_id"), turns["turn"].alias("turn"), role.alias("role"), text.alias("text"))
    digest = F.unhex(F.substring(F.sha2(F.concat_ws(":", F.char_length("role"), "role", "text"), 256), 1, 2 * DIGEST))
    at = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text"))
    placed = rows.select("conv_id", at.alias("at"), digest.alias("digest"), F.regexp_count("text", F.lit(_WORD)).alias("words"))
    placed = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("at", "digest", "words"))).alias("turns"))
    ids = conversations.select(conversations["conv_id"].cast("long").alias("conv_id")).where("conv_id is not null").distinct()
    path = F.unhex(F.array_join(F.transform("turns.digest", F.hex), ""))
    none = F.array().cast("array<int>")
    return ids.join(placed, "conv_id", "left").select("conv_id", F.coalesce(path, F.lit(b"")).alias("path"), F.coalesce("turns.words", none).alias("words"))


def _listed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (path, conv_id) rows to one row per path and stretch of ids, with the ids as text."""
    schema = pa.schema([("path", pa.binary()), ("words", pa.list_(pa.int32())), ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("ids", pa.string())])
    held: dict | None = None
    for batch in batches:
        out = []
        ids = batch.column(2).to_pylist()
        for path, words, conv_id in zip(batch.column(0).to_pylist(), batch.column(1), ids, strict=True):
            if held is None or held["path"] != path or held["n_convs"] >= RUN_PATHS:
                if held is not None:
                    out.append(held | {"ids": ",".join(held["ids"])})
                held = {"path": path, "words": words.as_py(), "conv_id": conv_id, "n_convs": 0, "ids": []}
            held["n_convs"] += 1
            held["ids"].append(str(conv_id))
        yield pa.RecordBatch.from_pylist(out, schema)
    if held is not None:
        yield pa.RecordBatch.from_pylist([held | {"ids": ",".join(held["ids"])}], schema)


def _distinct_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted stretches to one row per path, with the digest of all its ids."""
    schema = pa.schema([("path", pa.binary()), ("words", pa.list_(pa.int32())), ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("ends_sha256", pa.string())])
    held: dict | None = None
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if held is None or held["path"] != row["path"]:
                if held is not None:
                    out.append(held | {"ends_sha256": held["ends_sha256"].hexdigest()})
                held = row | {"ends_sha256": hashlib.sha256(row["ids"].encode())}
                continue
            held["ends_sha256"].update((("," if held["n_convs"] else "") + row["ids"]).encode())
            held["n_convs"] += row["n_convs"]
            held["conv_id"] = row["conv_id"] if held["conv_id"] is None else held["conv_id"]
        yield pa.RecordBatch.from_pylist(out, schema)
    if held is not None:
        yield pa.RecordBatch.from_pylist([held | {"ends_sha256": held["ends_sha256"].hexdigest()}], schema)


def _shared_turns(digests: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The number of leading turns that each path shares with the next one."""
    shared = np.zeros(max(0, len(size) - 1), np.int64)
    most = np.minimum(size[:-1], size[1:])
    alive = np.flatnonzero(most > 0)
    while len(alive):
        depth = shared[alive]
        alive = alive[(digests[first[alive] + depth] == digests[first[alive + 1] + depth]).all(axis=1)]
        shared[alive] += 1
        alive = alive[shared[alive] < most[alive]]
    return shared


def _merge_components(size: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Union-find over the LCP edges, deepest first, from left to right at one depth.

    Returns depth, parent (-1 for the top) and a path below it for each node; the
    first nodes are the paths' own.
    """
    depth, below, parent = size.tolist(), list(range(len(size))), [-1] * len(size)
    group, top = list(range(len(size))), list(range(len(size)))

    def find(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    for i in np.argsort(-shared, kind="stable").tolist():
        left, right, at = find(i), find(i + 1), int(shared[i])
        node = top[left]
        if depth[node] != at:
            parent[node] = node = len(depth)
            depth.append(at)
            below.append(i)
            parent.append(-1)
        parent[top[right]] = node
        group[right] = left
        top[left] = node
    return np.array(depth, np.int64), np.array(parent, np.int64), np.array(below, np.int64)


def build_forest(rows: pa.Table, run: int, last: bool, keep_paths: bool) -> pa.Table:
    """The trie of one run of sorted distinct paths: complete nodes, and open ones with the sums of what is complete below.

    With ``last``, no other run follows and every node is complete.  ``keep_paths`` writes the path of complete nodes too.
    """
    m = rows.num_rows
    raw, words = rows["path"].combine_chunks(), rows["words"].combine_chunks()
    size = words.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    first = np.cumsum(size) - size
    digests = np.frombuffer(b"".join(raw.to_pylist()), np.uint64).reshape(-1, DIGEST // 8)
    counts = np.concatenate(([0], np.cumsum(words.flatten().to_numpy(zero_copy_only=False), dtype=np.int64)))
    shared = _shared_turns(digests, first, size)
    depth, parent, below = _merge_components(size, shared)

    on_edge = np.maximum(np.minimum.accumulate(np.append(size[0], shared)), np.minimum.accumulate(np.append(shared, size[-1])[::-1])[::-1])
    is_open = np.zeros(len(depth), bool) if last else depth <= on_edge[below]

    own = {name: np.zeros(len(depth), np.int64) for name in _SUMS}
    for name in _SUMS:
        own[name][:m] = rows[name].to_numpy()
    conv_id = np.full(len(depth), _NO_ID)
    conv_id[:m] = rows["conv_id"].combine_chunks().fill_null(_NO_ID).to_numpy(zero_copy_only=False)
    n, children, leaves, saved = (own[name] for name in _SUMS)

    def words_between(nodes: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        start = first[below[nodes]]
        return counts[start + high] - counts[start + low]

    above = np.where(parent >= 0, depth[parent], -1)
    order = np.argsort(-depth, kind="stable")
    for nodes in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        nodes = nodes[~is_open[nodes]]
        leaves[nodes] += children[nodes] == 0
        up = nodes[parent[nodes] >= 0]
        to = parent[up]
        np.minimum.at(conv_id, to, conv_id[up])
        np.add.at(n, to, n[up])
        np.add.at(children, to, 1)
        np.add.at(leaves, to, leaves[up])
        np.add.at(saved, to, saved[up] + (n[up] - 1) * words_between(up, depth[to], depth[up]))

    # A complete node stands for itself and for the unbranched stretch above it, one node a turn.
    done = np.flatnonzero(~is_open)
    length = depth[done] - above[done]
    node = np.repeat(done, length)
    at = depth[node] - (np.arange(len(node)) - np.repeat(np.cumsum(length) - length, length))
    itself, topmost = at == depth[node], at == above[node] + 1
    of = parent[node]
    known = ~topmost | ((of >= 0) & ~is_open[of])
    ends = np.full(len(depth), None, object)
    ends[:m] = rows["ends_sha256"].to_pylist()
    total = saved[node] + (n[node] - 1) * words_between(node, np.maximum(at - 1, 0), depth[node])
    parent_id = np.where(topmost & (of >= 0), conv_id[of], conv_id[node])
    parent_id_known = known & (at > 0)

    def path_of(i: int) -> bytes:
        return raw[int(below[i])].as_py()[: DIGEST * int(depth[i])]

    def words_of(i: int) -> list[int]:
        return words[int(below[i])].as_py()[: int(depth[i])]

    complete = {
        "slot": pa.nulls(len(node), pa.int32()),
        "open": pa.array(np.zeros(len(node), bool)),
        "depth": at.astype(np.int32),
        "parent_slot": pa.array(of.astype(np.int32), mask=known),
        "parent_conv_id": pa.array(parent_id, mask=~parent_id_known),
        "path": pa.array([path_of(i) if s else None for i, s in zip(node, itself, strict=True)] if keep_paths else [None] * len(node), pa.binary()),
        "words": pa.nulls(len(node), pa.list_(pa.int32())),
        "conv_id": pa.array(conv_id[node]),
        "n_convs": n[node],
        "n_children": np.where(itself, children[node], 1),
        "n_leaves": leaves[node],
        "saved_tokens": total,
        "ends_sha256": pa.array([ends[i] if s else None for i, s in zip(node, itself, strict=True)], pa.string()),
    }
    going_on = np.flatnonzero(is_open)
    contracted = {
        "slot": going_on.astype(np.int32),
        "open": pa.array(np.ones(len(going_on), bool)),
        "depth": depth[going_on].astype(np.int32),
        "parent_slot": pa.nulls(len(going_on), pa.int32()),
        "parent_conv_id": pa.nulls(len(going_on), pa.int64()),
        "path": pa.array([path_of(i) for i in going_on], pa.binary()),
        "words": pa.array([words_of(i) for i in going_on], pa.list_(pa.int32())),
        "conv_id": pa.array(conv_id[going_on], mask=conv_id[going_on] == _NO_ID),
        **{name: own[name][going_on] for name in _SUMS},
        "ends_sha256": pa.array(ends[going_on].tolist(), pa.string()),
    }
    table = pa.concat_tables([pa.table(complete), pa.table(contracted)])
    return table.add_column(0, "run", pa.array(np.full(table.num_rows, run, np.int64)))


def _forests(paths: DataFrame, last: bool, keep_paths: bool) -> DataFrame:
    """Builds the forests of all runs of a sorted table."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, held, n_rows, n_bytes = TaskContext.get().partitionId() << 32, [], 0, 0
        for batch in batches:
            held.append(batch)
            n_rows, n_bytes = n_rows + batch.num_rows, n_bytes + batch.nbytes
            if not last and (n_rows >= RUN_PATHS or n_bytes >= RUN_BYTES):
                yield from build_forest(pa.Table.from_batches(held), run, last, keep_paths).to_batches(10_000)
                run, held, n_rows, n_bytes = run + 1, [], 0, 0
        if n_rows:
            yield from build_forest(pa.Table.from_batches(held), run, last, keep_paths).to_batches(10_000)

    return paths.select("path", "words", "conv_id", *_SUMS, "ends_sha256").mapInArrow(work, _LEVEL)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of all conversations, the root (depth 0, no turns) included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are sorted by number, null
    first, and ties by role, then text, so repeated rows are turns of their own.  A null role or
    text counts as empty.  ``conversations`` lists conversation ids in ``conv_id``, also those
    without turns; by default it is ``turns``.  Rows with a null conversation id are left out,
    as nodes are named by ids.  Without any conversation there is no node.

    A node's members are the conversations that begin with its turns.  Columns: ``conv_id``
    (smallest member), ``depth`` (turns), ``parent_conv_id`` (the parent's ``conv_id``),
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes in its subtree, itself
    included), ``saved_tokens`` (sum over its subtree of (n_convs - 1) times the words of the last turn)
    and ``ends_sha256`` (of the comma-joined sorted ids of the conversations that end here).
    """
    spark = turns.sparkSession
    root = work_dir(spark, "prefix_trie")
    paths = write_step(conversation_paths(turns, turns if conversations is None else conversations), f"{root}/paths")
    by_id = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").select("path", "words", "conv_id")
    stretches = by_id.mapInArrow(_listed_ids, f"{_PATH}, conv_id long, n_convs long, ids string")
    no_turns = spark.range(1).select(
        F.lit(b"").alias("path"), F.array().cast("array<int>").alias("words"), F.lit(None).cast("long").alias("conv_id"),
        F.lit(0).cast("long").alias("n_convs"), F.lit("").alias("ids"),
    )
    distinct = stretches.union(no_turns).repartition("path").sortWithinPartitions("path", F.asc_nulls_first("conv_id"))
    distinct = distinct.mapInArrow(_distinct_paths, f"{_PATH}, conv_id long, n_convs long, ends_sha256 string")
    zero = F.lit(0).cast("long")
    level = write_step(distinct.withColumns({"n_children": zero, "n_leaves": zero, "saved_tokens": zero}), f"{root}/distinct")

    levels: list[DataFrame] = []
    before, last = None, False
    while not last:
        n = level.count()
        last = bool(levels) and (n <= RUN_PATHS or n > before // 2)
        before = n
        paths = level.coalesce(1) if last else level.repartitionByRange("path")
        nodes = write_step(_forests(paths.sortWithinPartitions("path"), last, bool(levels)), f"{root}/level{len(levels)}")
        levels.append(nodes.withColumn("level", F.lit(len(levels))))
        totals = {name: F.sum(name).alias(name) for name in _SUMS}
        level = nodes.where("open").groupBy("path").agg(F.first("words").alias("words"), F.min("conv_id").alias("conv_id"), *totals.values(), F.max("ends_sha256").alias("ends_sha256"))
        if not last:
            level = write_step(level, f"{root}/open{len(levels)}")

    every = levels[0]
    for nodes in levels[1:]:
        every = every.unionByName(nodes)
    named = every.where("not open and path is not null").select("path", F.col("conv_id").alias("name"))
    parents = every.where("open").select("level", "run", F.col("slot").alias("parent_slot"), "path").join(named, "path").drop("path")
    complete = every.where("not open and n_convs > 0").join(parents, ["level", "run", "parent_slot"], "left")
    longs = [F.col(c).cast("long").alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    return complete.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), F.coalesce("parent_conv_id", "name").alias("parent_conv_id"), *longs,
        F.coalesce("ends_sha256", F.lit(NOBODY)).alias("ends_sha256"),
    )
