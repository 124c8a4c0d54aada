"""The trie of conversations that begin alike, with what sharing their beginnings saves.

Conversations are sorted by their turns, so all that share a beginning lie together.
Tasks read the sorted rows in blocks of bounded size and find the nodes of a block with
whole columns at once.  Only the nodes along a block's first and last conversation can
go on in another block; those open nodes are few, and Spark joins their parts afterwards.
So a beginning that very many conversations share is spread over many blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstar.llm.common import count_words, ready, stored

SHARD_CONVERSATIONS = 20_000
BLOCK_CELLS = 1_000_000  # turns of a block's matrix, fill included

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
        "ends_sha256 string")
# Open nodes come once for each conversation at a block's edge: ``edge`` orders these, ``ends`` lists
# the conversations of the block that end at the node.  Closed nodes below an open one name it.
FOUND = NODE + ", node string, parent string, words long, edge string, ends string"


def conversation_turns(rows: DataFrame) -> DataFrame:
    """(conv_id, turns) with the turns (role, text) in order, NULL first; ties go by role and text."""
    part = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    turn = F.struct(F.col("turn").isNotNull().alias("a"), F.col("turn").alias("b"), *part)
    return (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns")))


def _ids(turn: Column) -> list[Column]:
    """Two 64-bit hashes that stand for a turn."""
    role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
    return [F.xxhash64(role, text), F.xxhash64(text, F.lit("turn"), role)]


def _matrix(lists, columns: int, fill: int):
    """Lists of an Arrow array as rows of a matrix, filled up at the end."""
    import numpy as np
    offsets = lists.offsets.to_numpy().astype(np.int64)
    sizes = np.diff(offsets)
    out = np.full((len(sizes), columns), fill, np.int64)
    out[np.arange(columns) < sizes[:, None]] = lists.values.to_numpy()[offsets[0]:offsets[-1]]
    return out


def _blocks(batches: Iterator) -> Iterator:
    """Runs of rows whose matrix has about ``BLOCK_CELLS`` cells at most."""
    import numpy as np
    for batch in batches:
        sizes, start = batch.column("size").to_numpy(), 0
        while start < batch.num_rows:
            cells = np.maximum.accumulate(sizes[start:] + 1) * np.arange(1, len(sizes) - start + 1)
            end = start + max(1, int(np.searchsorted(cells, BLOCK_CELLS, side="right")))
            yield batch.slice(start, end - start)
            start = end


def _names(path) -> list[str]:
    """Name of each node along a conversation: a digest of its turns so far."""
    digest, names = hashlib.sha256(), [hashlib.sha256().hexdigest()[:32]]
    for turn in path:
        digest.update(turn.tobytes())
        names.append(digest.hexdigest()[:32])
    return names


def _listed(ids) -> str:
    return ",".join(map(str, ids))


NOBODY = hashlib.sha256(b"").hexdigest()


def _nodes_of_blocks(batches: Iterator) -> Iterator:
    """Rows (see ``FOUND``) of the nodes of each block of sorted conversations."""
    import numpy as np
    import pyarrow as pa
    from pyspark import TaskContext
    task, names = TaskContext.get().partitionId(), [f.split()[0] for f in FOUND.split(", ")]
    kinds = [pa.string() if f.split()[1] == "string" else pa.int64() for f in FOUND.split(", ")]
    for number, batch in enumerate(_blocks(batches)):
        size = batch.column("size").to_numpy().astype(np.int64)
        depth = int(size.max())
        # Filled up with the smallest number, a conversation sorts before those that go on from it.
        ids = _matrix(batch.column("ids"), 2 * depth, np.iinfo(np.int64).min)
        words = _matrix(batch.column("words"), depth, 0)
        conv = batch.column("conv_id").to_numpy()
        order = np.lexsort((conv, *ids.T[::-1]))
        size, ids, words, conv, n = size[order], ids[order], words[order], conv[order], len(order)
        # A row starts a node of depth d if any of its first d turns differs from the row before.
        starts = np.ones((n, depth + 1), bool)
        turns = ids.reshape(n, depth, 2)
        starts[1:, 0] = False
        starts[1:, 1:] = np.logical_or.accumulate((turns[1:] != turns[:-1]).any(axis=2)
                                                  | (size[:-1, None] <= np.arange(depth)), axis=1)
        starts &= np.arange(depth + 1) <= size[:, None]
        edges = [0] if n == 1 else [0, n - 1]
        paths = [_names(turns[i, :size[i]]) for i in edges]
        columns = {name: [] for name in names}

        def add(**values):
            rows = len(values["depth"])
            for name in names:
                columns[name].append(values.get(name, [None] * rows))
        leaves, saved = np.zeros(n, np.int64), np.zeros(n, np.int64)
        open_rows = []
        below = None
        for d in range(depth, -1, -1):
            at = np.flatnonzero(starts[:, d])
            there, ends = size >= d, size == d
            members = np.add.reduceat(there.astype(np.int64), at)
            first = np.minimum.reduceat(np.where(there, conv, np.iinfo(np.int64).max), at)
            is_open = (at == 0) | (np.searchsorted(at, n - 1, side="right") - 1 == np.arange(len(at))) & (size[n - 1] >= d)
            if below is None:
                children = np.zeros(len(at), np.int64)
            else:  # open children are counted once their parts are joined
                children = np.add.reduceat(below, at)
            tokens = (members - 1) * (words[at, d - 1] if d else 0)
            leaves[at] += np.where(is_open, 0, children == 0)
            saved[at] += np.where(is_open, 0, tokens)
            all_leaves, all_saved = np.add.reduceat(leaves, at), np.add.reduceat(saved, at)
            below = np.zeros(n, np.int64)
            below[at[~is_open]] = 1
            # Conversations that end here come first among the node's rows, smallest id first.
            stop = np.add.reduceat(ends.astype(np.int64), at)
            closed = np.flatnonzero(~is_open)
            if len(closed):
                up = np.flatnonzero(starts[:, d - 1])
                parent = np.searchsorted(up, at[closed], side="right") - 1
                parent_first = np.minimum.reduceat(np.where(size >= d - 1, conv, np.iinfo(np.int64).max), up)[parent]
                above = [None] * len(closed)
                for edge, path in zip(edges, paths):
                    if size[edge] >= d - 1:
                        mine = parent == np.searchsorted(up, edge, side="right") - 1
                        above = [path[d - 1] if m else a for m, a in zip(mine.tolist(), above)]
                digests = [hashlib.sha256(_listed(conv[a:a + k].tolist()).encode()).hexdigest() if k else NOBODY
                           for a, k in zip(at[closed].tolist(), stop[closed].tolist())]
                add(conv_id=first[closed], depth=np.full(len(closed), d), parent_conv_id=parent_first, n_convs=members[closed],
                    n_children=children[closed], n_leaves=all_leaves[closed], saved_tokens=all_saved[closed],
                    ends_sha256=digests, parent=above)
            seen = set()
            for side, (edge, path) in enumerate(zip(edges, paths)):
                if size[edge] >= d:
                    i = int(np.searchsorted(at, edge, side="right")) - 1
                    whole = i not in seen  # both edges may share the node: its figures count once
                    seen.add(i)
                    open_rows.append(dict(
                        conv_id=first[i], depth=d, n_convs=members[i] * whole, n_children=children[i] * whole,
                        n_leaves=all_leaves[i] * whole, saved_tokens=all_saved[i] * whole, node=path[d],
                        parent=path[d - 1] if d else None, words=words[at[i], d - 1] if d else 0,
                        edge=f"{task:08}-{number:08}-{side}", ends=_listed(conv[at[i]:at[i] + stop[i]].tolist()) if whole else ""))
        add(**{name: [r.get(name) for r in open_rows] for name in names})
        arrays = [pa.concat_arrays([pa.array(part, kind) for part in columns[name]]) for name, kind in zip(names, kinds)]
        yield pa.RecordBatch.from_arrays(arrays, names)


def _digests(batches: Iterator) -> Iterator:
    """(node, ends_sha256) of lists that come in parts, in order; no list is held as a whole."""
    import pyarrow as pa
    node, digest = None, None
    for batch in batches:
        done = []
        for name, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
            if name == node:
                digest.update(b"," + ends.encode())
            else:
                done += [(node, digest.hexdigest())] if digest else []
                node, digest = name, hashlib.sha256(ends.encode())
        yield pa.RecordBatch.from_pydict({"node": [n for n, _ in done], "ends_sha256": [h for _, h in done]},
                                         schema=pa.schema([("node", pa.string()), ("ends_sha256", pa.string())]))
    if digest:
        yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]})


def _joined(parts: DataFrame) -> DataFrame:
    """Open nodes made whole from their parts in all blocks.

    A node's figures lack what its open descendants add.  Each of these is counted at the
    first edge it lies on, and summed up along that edge, so every node above gets one
    value per edge.
    """
    zero = F.lit(0).cast("long")
    nodes = parts.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"),
        F.max("words").alias("words"), F.min("edge").alias("first_edge"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    more = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("more"))
    nodes = stored(nodes.join(more, "node", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", zero)), "open")
    own = nodes.select("node", "first_edge", (F.col("n_children") == 0).cast("long").alias("leaf"),
                       ((F.col("n_convs") - 1) * F.col("words")).alias("tokens"))
    upwards = Window.partitionBy("edge").orderBy(F.desc("depth"))
    counted = F.col("edge") == F.col("first_edge")
    sums = (parts.select("node", "edge", "depth").join(own, "node")
            .select("node", *[F.sum(F.when(counted, F.col(c)).otherwise(0)).over(upwards).alias(c) for c in ("leaf", "tokens")])
            .groupBy("node").agg(F.sum("leaf").alias("leaf"), F.sum("tokens").alias("tokens")))
    ends = (parts.filter("ends != ''").select("node", "edge", "ends").repartition("node").sortWithinPartitions("node", "edge")
            .mapInArrow(_digests, "node string, ends_sha256 string"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(sums, "node").join(ends, "node", "left").join(above, "parent", "left")
            .select("node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
                    (F.col("n_leaves") + F.col("leaf")).alias("n_leaves"), (F.col("saved_tokens") + F.col("tokens")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(NOBODY)).alias("ends_sha256")))


def prefix_trie(conversations: DataFrame, shard: int = SHARD_CONVERSATIONS) -> DataFrame:
    """One row per distinct beginning of the conversations (conv_id, turns), the empty one included.

    ``turns`` is an array of (role, text), where NULL counts as empty; a NULL array is a
    conversation without turns.  Rows without ``conv_id`` are left out, and each other row
    is a conversation, so ids should not repeat.  An empty table has no nodes; other
    columns are ignored.

    ``conv_id`` is the smallest of the ``n_convs`` conversations that begin so, and names
    the node together with ``depth``.  ``n_leaves`` counts the longest beginnings below;
    ``saved_tokens`` the words below that need not be read again where beginnings are
    shared; ``ends_sha256`` is the digest of the ids that end here, ascending, comma-joined.
    """
    ready(conversations.sparkSession)
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    rows = stored(conversations.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.size(turns).alias("size"),
        F.flatten(F.transform(turns, lambda t: F.array(*_ids(t)))).alias("ids"),
        F.transform(turns, lambda t: count_words(F.coalesce(t["text"], F.lit("")))).alias("words")), "paths")
    shards = max(1, -(-rows.count() // shard))
    found = stored(rows.repartitionByRange(shards, "ids", "conv_id").sortWithinPartitions("ids", "conv_id")
                   .mapInArrow(_nodes_of_blocks, FOUND), "nodes")
    columns = [f.split()[0] for f in NODE.split(", ")]
    whole = stored(_joined(found.filter("node IS NOT NULL")), "whole")
    closed = found.filter("node IS NULL")
    below = closed.filter("parent IS NOT NULL").drop("parent_conv_id").join(
        whole.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent")
    return (closed.filter("parent IS NULL").select(*columns).unionByName(below.select(*columns))
            .unionByName(whole.select(*columns)))
