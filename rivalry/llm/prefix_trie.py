"""The trie of shared conversation beginnings, and what training on shared turns once would save.

A node stands for a distinct sequence of first turns; the root is the empty one.
The trie is found from its deepest level upwards.  At each depth the nodes that are
left meet the conversations that end there; a node is finished, its last turn is
stripped, and nodes with the same remaining turns are merged.  So counts and sums of
whole subtrees are ready as soon as their top is known.

Conversations with the same turns are one entry from the start.  Entries that share
their first turns are peeled in one task, down to the depth where their beginning is
shared by few enough.  Above that, only the beginnings that many entries share are
left, and those are few: each has more than a fixed part of all entries below it.

Defined cases: rows without a conv_id are ignored; turns with equal numbers follow
each other by role and text; null roles and texts are empty; repeated rows are turns
of their own; a conversation without turns belongs to the root; an empty table gives
an empty result.  The turns of one conversation have to fit into memory.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivalry.llm.common import saved, saved_with_totals

KEY = 16  # bytes of a node's key, a digest of its turns
MEMBERS_PER_PART = 4_000
TURNS_PER_TASK = 200_000
ENTRY = ("path binary, sizes binary, first_id long, members long, children long, leaves long, saved long, ends string")
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")
NO_ENDS = hashlib.sha256(b"").hexdigest()


def conversation_turns(rows: DataFrame) -> DataFrame:
    """One row per conversation, ``conv_id`` and ``turns`` (role, text) in order, from one row per turn."""
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    turns = F.sort_array(F.collect_list(F.struct(F.col("turn").cast("long").alias("turn"), *text)))
    return (rows.filter("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.transform(turns, lambda t: t.dropFields("turn")).alias("turns")))


def _with_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of all nodes on a conversation's way down, the length of each turn's text, and the key of the last node."""
    for batch in batches:
        paths, sizes, ends = [], [], []
        for turns in batch.column("turns").to_pylist():
            keys = [b""]
            for turn in turns:
                role, text = turn["role"].encode(), turn["text"].encode()
                keys.append(hashlib.blake2b(keys[-1] + len(role).to_bytes(8, "little") + role + text, digest_size=KEY).digest())
            paths.append(b"".join(keys))
            sizes.append(np.array([len(turn["text"]) for turn in turns], "<i8").tobytes())
            ends.append(keys[-1])
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(ends, pa.binary()), pa.array(paths, pa.binary()),
                                          pa.array(sizes, pa.binary())], ["conv_id", "last", "path", "sizes"])


def _member_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write the ids of conversations with the same turns, which come in order, as lists of bounded length."""
    names = ["last", "path", "sizes", "first_id", "members", "ids"]

    def batch_of(rows):
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
            zip(*rows), [pa.binary()] * 3 + [pa.int64()] * 2 + [pa.string()])], names)

    now, ids, rows = None, [], []
    for batch in batches:
        for conv_id, *same in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "last", "path", "sizes"))):
            if ids and (same != now or len(ids) == MEMBERS_PER_PART):
                rows.append((*now, ids[0], len(ids), ",".join(map(str, ids))))
                ids = []
            now = same
            ids.append(conv_id)
        if len(rows) > 1000:
            yield batch_of(rows)
            rows = []
    if ids:
        rows.append((*now, ids[0], len(ids), ",".join(map(str, ids))))
    if rows:
        yield batch_of(rows)


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry per distinct conversation, from its lists of members in order; the ids go through the digest one list at a time."""
    def batch_of(rows):
        kinds = [pa.binary()] * 2 + [pa.int64()] * 5 + [pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                          ["path", "sizes", "first_id", "members", "children", "leaves", "saved", "ends"])

    last, rows, entry, digest = None, [], None, None
    for batch in batches:
        for key, path, sizes, first_id, members, ids in zip(*(batch.column(c).to_pylist() for c in (
                "last", "path", "sizes", "first_id", "members", "ids"))):
            if key == last:
                digest.update(b"," + ids.encode())
                entry[3] += members
                continue
            if entry:
                rows.append((*entry, digest.hexdigest()))
            last, digest, entry = key, hashlib.sha256(ids.encode()), [path, sizes, first_id, members, 0, 0, 0]
        if len(rows) > 1000:
            yield batch_of(rows)
            rows = []
    if entry:
        rows.append((*entry, digest.hexdigest()))
        yield batch_of(rows)


def distinct_conversations(conversations: DataFrame) -> DataFrame:
    """Entries of conversations that have the same turns, each with a digest of its sorted members."""
    paths = saved(conversations.select(F.col("conv_id").cast("long"), "turns")
                  .mapInArrow(_with_paths, "conv_id long, last binary, path binary, sizes binary"), "conversation-paths")
    # dealt by range, so that a text that many conversations share is spread over tasks
    lists = (paths.repartitionByRange("last", "conv_id").sortWithinPartitions("last", "conv_id")
             .mapInArrow(_member_lists, "last binary, path binary, sizes binary, first_id long, members long, ids string"))
    return lists.repartition("last").sortWithinPartitions("last", "first_id").mapInArrow(_entries, ENTRY)


def _merge(node: list, first_id: int, *totals: int) -> None:
    node[1] = min(node[1], first_id)
    for i, total in enumerate(totals, 2):
        node[i] += total


def peel(entries: list[tuple], top: int) -> tuple[list[tuple], list[tuple]]:
    """Finish all nodes from the deepest to depth ``top``.

    Returns the nodes below ``top``, each with its path and its parent's conv_id, and those at ``top``
    as (path, sizes, node), whose parents are not known here.
    """
    ending: dict[int, list[tuple]] = defaultdict(list)
    for entry in entries:
        ending[len(entry[0]) // KEY].append(entry)
    rows: list[tuple] = []
    nodes: dict[bytes, list] = {}
    children: dict[bytes, list[tuple]] = {}  # finished nodes of the level below, by their parent's path
    for depth in range(max(ending, default=top), top - 1, -1):
        for path, sizes, *totals, ends in ending.pop(depth, ()):
            node = nodes.setdefault(path, [sizes, totals[0], 0, 0, 0, 0, NO_ENDS])
            _merge(node, *totals)
            if ends != NO_ENDS:
                node[-1] = ends
        finished: dict[bytes, list[tuple]] = defaultdict(list)
        stripped: dict[bytes, list] = {}
        for path, node in nodes.items():
            sizes, first_id, members, n_children, leaves, saved_tokens, ends = node
            leaves = leaves or 1
            saved_tokens += (members - 1) * int.from_bytes(sizes[-8:], "little")
            rows += [(below, conv_id, at, first_id, *rest) for below, conv_id, at, _, *rest in children.get(path, ())]
            above = path[:-KEY] if depth > top else path
            finished[above].append((path, first_id, depth, None, members, n_children, leaves, saved_tokens, ends))
            if depth > top:
                parent = stripped.setdefault(above, [sizes[:-8], first_id, 0, 0, 0, 0, NO_ENDS])
                _merge(parent, first_id, members, 1, leaves, saved_tokens)
        if depth == top:
            return rows, [(path, nodes[path][0], found[0]) for path, found in finished.items()]
        nodes, children = stripped, finished
    return rows, []


def _shared_beginnings(entries: DataFrame, turns_per_task: int) -> set[bytes]:
    """Keys of the nodes with more turns below them than a task should take; at each depth at most one per ``turns_per_task`` turns."""
    shared: set[bytes] = set()
    left, depth = entries, 0
    while True:
        key = F.substring("path", KEY * depth + 1, KEY)
        counts = (left.filter(F.octet_length("path") > KEY * depth).groupBy(key.alias("key"))
                  .agg(F.sum(F.octet_length("path") / KEY - depth).alias("turns"), F.count(F.lit(1)).alias("entries")))
        found = counts.filter((F.col("turns") > turns_per_task) & (F.col("entries") > 10)).select("key").collect()
        if not found:
            return shared
        shared.update(bytes(r.key) for r in found)
        table = entries.sparkSession.createDataFrame(found, "key binary")
        left = entries.join(F.broadcast(table), key == F.col("key"), "left_semi")
        depth += 1


def prefix_trie(conversations: DataFrame, turns_per_task: int = TURNS_PER_TASK) -> DataFrame:
    """One row per node, from one row per conversation (``conversation_turns``).

    conv_id is the node's smallest member and parent_conv_id its parent's (null for the root); n_convs
    counts members, n_leaves the childless nodes of the subtree; saved_tokens adds up, over the
    subtree, the length of each node's last text times its members but one; ends_sha256 is the digest
    of the comma-joined ids, in ascending order, of the conversations that end at the node.
    """
    entries, totals = saved_with_totals(distinct_conversations(conversations), "distinct-conversations",
                                        turns=F.sum(F.octet_length("path")) / KEY)
    splits = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared = _shared_beginnings(entries, min(turns_per_task, max(100, int(totals["turns"] or 0) // splits)))

    def placed(batches):
        for batch in batches:
            tops = []
            for path in batch.column("path").to_pylist():
                at = 0
                while path[at:at + KEY] in shared:
                    at += KEY
                tops.append(path[:at + KEY] if len(path) > at else None)
            yield batch.append_column("top", pa.array(tops, pa.binary()))

    def batch_of(nodes, kinds):
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*nodes), kinds)], [str(i) for i in range(len(kinds))])

    def subtrees(batches):
        """Peel the entries of each top, which come one after the other."""
        kinds = [pa.binary()] * 2 + [pa.int64()] * 7 + [pa.string()]
        top, group, nodes = None, [], []

        def finish():
            rows, tops = peel(group, len(top) // KEY)
            nodes.extend((None, None, *row[1:]) for row in rows)
            nodes.extend((path[:-KEY], sizes[:-8], *node[1:]) for path, sizes, node in tops)

        for batch in batches:
            for *entry, its_top in zip(*(c.to_pylist() for c in batch.columns)):
                if group and its_top != top:
                    finish()
                    group = []
                top = its_top
                group.append(tuple(entry))
            if len(nodes) > 5000:
                yield relabelled(batch_of(nodes, kinds), below_names)
                nodes = []
        if group:
            finish()
            yield relabelled(batch_of(nodes, kinds), below_names)

    def summit(batches):
        """Peel what is left above all tops down to the root."""
        entries = [entry for batch in batches for entry in zip(*(c.to_pylist() for c in batch.columns))]
        if entries:
            rows, root = peel(entries, 0)
            kinds = [pa.binary()] + [pa.int64()] * 7 + [pa.string()]
            yield relabelled(batch_of([*rows, *(node for _, _, node in root)], kinds), ["path", *node_names])

    def relabelled(batch, names):
        return pa.RecordBatch.from_arrays(batch.columns, names)

    node_names = [field.split()[0] for field in NODE.split(", ")]
    below_names = ["above", "above_sizes", *node_names]
    by_top = entries.mapInArrow(placed, f"{ENTRY}, top binary")
    below = saved(by_top.filter("top is not null").repartition("top").sortWithinPartitions("top")
                  .mapInArrow(subtrees, f"above binary, above_sizes binary, {NODE}"), "subtree-nodes")
    # sums of the nodes whose parents are still open, one row per parent
    parents = (below.filter("above is not null").groupBy(F.col("above").alias("path"))
               .agg(F.first("above_sizes").alias("sizes"), F.min("conv_id").alias("first_id"), F.sum("n_convs").alias("members"),
                    F.count(F.lit(1)).alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"),
                    F.lit(NO_ENDS).alias("ends")))
    above = saved(by_top.filter("top is null").drop("top").unionByName(parents).coalesce(1)
                  .mapInArrow(summit, f"path binary, {NODE}"), "upper-nodes")
    known = below.filter("above is null").select(node_names)
    tops = (below.filter("above is not null").drop("parent_conv_id")
            .join(F.broadcast(above.select(F.col("path").alias("above"), F.col("conv_id").alias("parent_conv_id"))), "above"))
    return known.unionByName(tops.select(node_names)).unionByName(above.select(node_names))
