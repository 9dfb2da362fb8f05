"""Prefix tree of conversations: which openings are shared, how often and what sharing saves.

Conversations are sorted by their turns, so those with a common opening lie side
by side.  Within a block of sorted conversations, neighbours are united by
falling number of common turns (Kruskal's order); every union is a branching node
of the block's forest, and the turns between two unions are a chain of nodes with
one child each.  A block hands on one summary row per node.  Openings that run
across the end of a block appear in both forests: their summaries are added up,
and one correction per block boundary takes back what both sides have counted.

Texts stay where they are: a turn travels as a 16-byte digest and a word count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import blake2b, sha256
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.words import word_count
from encore.session import ensure_checkpoint_dir, ensure_package_on_workers

BLOCK = 10_000  # conversations united at a time
IDS = 1000  # ids in one row on their way to a common digest
DIGEST = 16

NODE = pa.schema(
    {
        "node": pa.binary(), "parent": pa.binary(), "depth": pa.int64(), "conv_id": pa.int64(), "n_convs": pa.int64(),
        "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_tokens": pa.int64(), "ends_sha256": pa.string(),
        "ids": pa.string(), "path": pa.binary(), "words": pa.list_(pa.int64()), "last": pa.bool_(),
    }
)
NODE_TYPES = (
    "node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, ids string, path binary, words array<long>, last boolean"
)


@dataclass(slots=True)
class Conversation:
    conv_id: int
    path: bytes  # digests of the turns
    words: list[int]  # of each turn
    nodes: list[bytes]  # name of the node at each depth, the root first

    @classmethod
    def read(cls, conv_id: int, path: bytes, words: list[int]) -> Conversation:
        name, nodes = blake2b(digest_size=DIGEST), [b""]
        for k in range(0, len(path), DIGEST):
            name.update(path[k : k + DIGEST])
            nodes.append(name.copy().digest())
        return cls(conv_id, path, words, nodes)

    def common(self, other: Conversation) -> int:
        """Number of turns that both begin with."""
        depth = min(len(self.words), len(other.words))
        if self.nodes[depth] == other.nodes[depth]:
            return depth
        return next(d for d in range(depth) if self.nodes[d + 1] != other.nodes[d + 1])


@dataclass(slots=True)
class Component:
    """Conversations first to last of a block, united in a node at ``depth`` that may still grow."""

    first: int
    last: int
    depth: int
    least: int  # smallest conv_id
    ends: int = 1  # conversations that end here; they come first
    children: int = 0
    leaves: int = 0
    saved: int = 0  # below this node

    def absorb(self, other: Component) -> None:
        self.last, self.least = other.last, min(self.least, other.least)
        self.ends += other.ends
        self.children += other.children
        self.leaves += other.leaves
        self.saved += other.saved


def block_forest(block: list[Conversation]) -> Iterator[dict]:
    """Summary rows of all nodes that sorted conversations have: one row for each distinct opening."""

    def lift(part: Component, depth: int) -> Iterator[dict]:
        """Close the nodes of a component that lie deeper than ``depth``."""
        nodes, words = block[part.first].nodes, block[part.first].words
        n = part.last - part.first + 1
        while part.depth > depth:
            part.saved += (n - 1) * words[part.depth - 1]
            part.leaves = part.leaves or 1
            yield from closed(part, nodes[part.depth], nodes[part.depth - 1], n)
            part.depth, part.ends, part.children = part.depth - 1, 0, 1

    def closed(part: Component, node: bytes, parent: bytes | None, n: int) -> Iterator[dict]:
        row = {
            "node": node, "parent": parent, "depth": part.depth, "conv_id": part.least, "n_convs": n,
            "n_children": part.children, "n_leaves": part.leaves or 1, "saved_tokens": part.saved,
        }
        ids = [str(c.conv_id) for c in block[part.first : part.first + part.ends]]
        if ids and part.first > 0 and part.first + part.ends < len(block):
            row["ends_sha256"] = sha256(",".join(ids).encode()).hexdigest()
        elif ids:  # the neighbouring block may hold more of them
            for k in range(0, len(ids), IDS):
                yield {"node": node, "conv_id": block[part.first + k].conv_id, "ids": ",".join(ids[k : k + IDS])}
        yield row

    common = [a.common(b) for a, b in zip(block, block[1:], strict=False)]
    # a component is known at its first and at its last conversation
    parts = [Component(k, k, len(c.words), c.conv_id) for k, c in enumerate(block)]
    for k in sorted(range(len(common)), key=common.__getitem__, reverse=True):
        left, right = parts[k], parts[k + 1]
        yield from lift(left, common[k])
        yield from lift(right, common[k])
        left.absorb(right)
        parts[left.first] = parts[left.last] = left
    yield from lift(parts[0], 0)
    yield from closed(parts[0], b"", None, len(block))


def seam(before: Conversation, after: Conversation) -> Iterator[dict]:
    """What two blocks have both counted on the opening that the end of one shares with the start of the next."""
    depth = before.common(after)
    saved = 0
    for d in range(depth, -1, -1):
        saved += before.words[d - 1] if d else 0
        yield {
            "node": before.nodes[d], "depth": d, "n_convs": 0, "n_children": -int(d < depth),
            "n_leaves": -int(depth == len(before.words)), "saved_tokens": saved,
        }


def _rows(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while some := list(islice(rows, 5000)):
        yield pa.RecordBatch.from_pylist(some, NODE)


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[Conversation]:
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "path", "words")), strict=True):
            yield Conversation.read(*row)


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Node summaries of one partition, and its first and last conversation."""

    def rows() -> Iterator[dict]:
        convs, before = _conversations(batches), None
        while block := list(islice(convs, BLOCK)):
            if before is None:
                yield {"conv_id": block[0].conv_id, "path": block[0].path, "words": block[0].words, "last": False}
            else:
                yield from seam(before, block[0])
            yield from block_forest(block)
            before = block[-1]
        if before:
            yield {"conv_id": before.conv_id, "path": before.path, "words": before.words, "last": True}

    return _rows(rows())


def _seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[dict]:
        for batch in batches:
            for r in batch.to_pylist():
                yield from seam(Conversation.read(0, r["path_before"], r["words_before"]), Conversation.read(0, r["path"], r["words"]))

    return _rows(rows())


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for the sorted ids of each node, however many rows they fill."""
    node, digest = None, None
    for batch in batches:
        found = []
        for name, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if name == node:
                digest.update(b",")
            else:
                found += [(node, digest.hexdigest())] if digest else []
                node, digest = name, sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], t) for k, t in enumerate((pa.binary(), pa.string()))], ["_node", "_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["_node", "_sha256"])


def sorted_paths(turns: DataFrame) -> DataFrame:
    """``conv_id, path, words`` of every conversation, sorted by the digests of its turns and then by conv_id."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turn = F.when(F.col("turn").isNotNull(), F.struct("turn", digest.alias("digest"), word_count(text).alias("words")))
    paths = (
        turns.where("conv_id is not null")
        .select(F.col("conv_id").cast("long"), turn.alias("_turn"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("_turn")).alias("_turns"))
        .select("conv_id", F.unhex(F.array_join("_turns.digest", "")).alias("path"), F.col("_turns.words").alias("words"))
    )
    return paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")


def prefix_trie(turns: DataFrame) -> DataFrame:
    """All nodes of the prefix tree over conversations, given as rows (conv_id, turn, role, text).

    A node is a distinct sequence of first turns, the root the empty one; turns
    are equal if role and text are.  Per node: ``conv_id`` (the smallest of its
    conversations), ``depth`` in turns, ``parent_conv_id`` (null for the root),
    ``n_convs``, ``n_children``, ``n_leaves`` below it or itself, ``saved_tokens``
    (words that need not be processed again below it if every node is processed
    once) and ``ends_sha256``, the digest of the comma-joined ids of the
    conversations that end there.

    A null role or text counts as empty.  A row without ``turn`` adds no turn, but
    its conversation exists; equal ``turn`` numbers are ordered by content, and
    repeated rows are turns of their own.  Rows without conv_id are left out.  An
    empty table has no nodes.  Other columns are not looked at.  A conversation
    takes 16 bytes per turn in a task, whatever the length of its texts.
    """
    ensure_package_on_workers(turns.sparkSession)
    ensure_checkpoint_dir(turns.sparkSession)
    made = sorted_paths(turns).mapInArrow(_forests, NODE_TYPES).checkpoint()

    # two rows per partition
    order = Window.orderBy("path", "conv_id", "last")
    borders = made.where("last is not null").select(
        "path", "words", "last", F.lag("path").over(order).alias("path_before"), F.lag("words").over(order).alias("words_before")
    )
    seams = borders.where("not last and path_before is not null").drop("last").mapInArrow(_seams, NODE_TYPES)
    nodes = (
        made.where("n_convs is not null")
        .unionByName(seams)
        .groupBy("node")
        .agg(
            *[F.max(c).alias(c) for c in ("parent", "depth", "ends_sha256")],
            F.min("conv_id").alias("conv_id"),
            *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        )
    )
    ids = made.where("ids is not null").select("node", "conv_id", "ids")
    joined = ids.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(_digests, "_node binary, _sha256 string")
    parents = nodes.select(F.col("node").alias("_parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(joined, F.col("node") == F.col("_node"), "left")
        .join(parents, F.col("parent") == F.col("_parent"), "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("_sha256", "ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"),
        )
    )
