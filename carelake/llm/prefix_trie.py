"""Prefix trie of conversations: which opening turns they share, and what caching them would save.

Each turn is written as a digest of fixed width, so a conversation is a string of bytes whose
prefixes at multiples of that width are its openings. Spark sorts these keys over tasks, and
each task puts its part into an adaptive radix tree: branches hold their children in a layout
that grows with their number, and bytes without a branch are one edge. All nodes but those on
the way to the part's first and last key are complete there. The others, two paths a task,
are put together in a last tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.scratch import Scratch

TURN_BYTES = 16
#: Different conversations that a task holds in one tree.
KEYS_AT_ONCE = 50_000
WORD = r"[^\x20\x09-\x0D]+"
NO_ID = 2**63
NO_ENDS = hashlib.sha256().hexdigest()


@dataclass
class Part:
    """What is known below one prefix: of the conversations that end there, and of children that are complete."""

    key: bytes
    words: list[int]  # of each turn of the key
    convs: int = 0
    low: int = NO_ID
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: str | None = None
    shared: bool = False  # whether other tasks or trees refer to this node
    rows: list[dict] = field(default_factory=list)  # complete children that wait for their parent's conv_id

    def add(self, other: Part) -> None:
        self.convs += other.convs
        self.low = min(self.low, other.low)
        self.children += other.children
        self.leaves += other.leaves
        self.saved += other.saved
        self.ends = self.ends or other.ends
        self.shared |= other.shared
        self.rows += other.rows


class Branch:
    """A node of the radix tree: the bytes on its edge, the part that ends there, and its children.

    Up to 16 children are found by searching their first bytes, up to 48 through an index of 256
    places, and more lie in 256 places themselves.
    """

    __slots__ = ("edge", "part", "index", "children")

    def __init__(self, edge: bytes, part: Part | None = None):
        self.edge, self.part = edge, part
        self.index: bytearray | None = bytearray()
        self.children: list[Branch | None] = []

    def child(self, byte: int) -> Branch | None:
        if self.index is None:
            return self.children[byte]
        at = self.index.find(byte) if len(self.index) <= 16 else self.index[byte] - 1
        return self.children[at] if at >= 0 else None

    def put(self, byte: int, child: Branch) -> None:
        count = len(self.children)
        if self.index is None:
            self.children[byte] = child
            return
        if count == 16:
            wide = bytearray(256)
            for at, first in enumerate(self.index, 1):
                wide[first] = at
            self.index = wide
        elif count == 48:
            self.children = [self.children[at - 1] if at else None for at in self.index]
            self.children[byte], self.index = child, None
            return
        self.children.append(child)
        if count < 16:
            self.index.append(byte)
        else:
            self.index[byte] = count + 1


def insert(root: Branch, part: Part) -> None:
    """Puts a part at its key, splitting the edge that the key leaves."""
    node, at, key = root, 0, part.key
    while True:
        edge = node.edge
        if not key.startswith(edge, at):
            same = next((k for k, byte in enumerate(edge) if at + k == len(key) or key[at + k] != byte))
            lower = Branch(edge[same + 1 :], node.part)
            lower.index, lower.children = node.index, node.children
            node.edge, node.part, node.index, node.children = edge[:same], None, bytearray(), []
            node.put(edge[same], lower)
        at += len(node.edge)
        if at == len(key):
            if node.part:
                node.part.add(part)
            else:
                node.part = part
            return
        below = node.child(key[at])
        if below is None:
            node.put(key[at], Branch(key[at + 1 :], part))
            return
        node, at = below, at + 1


def nodes(parts: Iterable[Part], borders: tuple[bytes, ...]) -> tuple[list[dict], list[Part]]:
    """The complete nodes of a tree over ``parts``, and what is known of the others.

    Prefixes of the keys in ``borders`` are not complete: more of them may lie elsewhere. Only
    depths that end a turn give nodes.
    """
    root = Branch(b"")
    for part in parts:
        insert(root, part)
    order, found = [(root, -1, -1, 0)], 0  # node, its parent's place, bytes above and down to it
    while found < len(order):
        node, _, _, end = order[found]
        order += [(child, found, end, end + 1 + len(child.edge)) for child in node.children if child]
        found += 1
    below: list[Part | None] = [None] * len(order)
    complete, rest = [], []
    for place in range(len(order) - 1, -1, -1):
        node, parent, start, end = order[place]
        here = below[place]
        if node.part:
            if here:
                node.part.add(here)
            here = node.part
        below[place] = None
        if here is None:
            continue
        for depth in range(end // TURN_BYTES, start // TURN_BYTES, -1):
            prefix = here.key[: depth * TURN_BYTES]
            if any(key.startswith(prefix) for key in borders):
                if here.convs:
                    for row in here.rows:
                        row["parent_key"] = prefix
                    here.key, here.words, here.shared, here.rows = prefix, here.words[:depth], True, []
                    rest.append(here)
                here = Part(here.key, here.words)
                continue
            saved = here.saved + (here.convs - 1) * here.words[depth - 1] if depth else here.saved
            row = {
                "conv_id": here.low, "depth": depth, "parent_conv_id": None, "n_convs": here.convs, "n_children": here.children,
                "n_leaves": here.leaves if here.children else 1, "saved_tokens": saved, "ends_sha256": here.ends or NO_ENDS,
                "parent_key": None, "key": prefix if here.shared else None,
            }
            for child in here.rows:
                child["parent_conv_id"] = here.low
            complete.append(row)
            here = Part(here.key, here.words, here.convs, here.low, 1, row["n_leaves"], saved, rows=[row])
        if parent >= 0:
            if below[parent]:
                key, words = max((below[parent].key, below[parent].words), (here.key, here.words), key=lambda x: len(x[0]))
                below[parent].add(here)
                below[parent].key, below[parent].words = key, words
            else:
                below[parent] = here
    return complete, rest


# Spark ----------------------------------------------------------------------------

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
PARTIAL = f"{NODE}, parent_key binary, key binary, words array<long>"
PIECE = "key binary, words array<long>, first long, convs long, ids string"
_TYPES = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}


def _batch(rows: list[dict], schema: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, pa.schema([(name, _TYPES[kind]) for name, kind in map(str.split, schema.split(", "))]))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal conversations of a batch as one row. Batches are ascending runs of conv_id."""
    for batch in batches:
        groups: dict[bytes, list[int]] = {}
        for at, key in enumerate(batch.column(1).to_pylist()):
            groups.setdefault(key, []).append(at)
        ids = batch.column(0).to_pylist()
        yield _batch([
            {"key": key, "words": batch.column(2)[at[0]].as_py(), "first": ids[at[0]], "convs": len(at), "ids": ",".join(str(ids[k]) for k in at)}
            for key, at in groups.items()
        ], PIECE)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[Part]:
    """One part per distinct conversation, from pieces sorted by key and first conv_id."""
    part, ends = None, None
    for batch in batches:
        for piece in batch.to_pylist():
            if part is None or part.key != piece["key"]:
                if part:
                    part.ends = ends.hexdigest()
                    yield part
                part, ends = Part(piece["key"], piece["words"]), hashlib.sha256()
            ends.update(f"{',' if part.convs else ''}{piece['ids']}".encode())
            part.convs += piece["convs"]
            part.low = min(part.low, piece["first"])
    if part:
        part.ends = ends.hexdigest()
        yield part


def _partial(parts: list[Part]) -> list[dict]:
    """Parts as rows; ``words`` marks them as not complete."""
    return [
        {"conv_id": p.low, "n_convs": p.convs, "n_children": p.children, "n_leaves": p.leaves, "saved_tokens": p.saved, "ends_sha256": p.ends, "key": p.key, "words": p.words}
        for p in parts
    ]


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one task's range of keys. The open nodes of one tree are carried into the next."""
    first, held, rest = None, [], []
    for part in _conversations(batches):
        first = part.key if first is None else first
        held.append(part)
        if len(held) >= KEYS_AT_ONCE:
            complete, rest = nodes([*rest, *held], (first, part.key))
            held = []
            yield _batch(complete, PARTIAL)
    if first is not None:
        last = held[-1].key if held else max(p.key for p in rest)
        complete, rest = nodes([*rest, *held], (first, last))
        yield _batch(complete, PARTIAL)
        yield _batch(_partial(rest), PARTIAL)


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One tree over the open nodes of all tasks."""
    parts = [
        Part(r["key"], r["words"], r["n_convs"], r["conv_id"], r["n_children"], r["n_leaves"], r["saved_tokens"], r["ends_sha256"], True)
        for batch in batches for r in batch.to_pylist()
    ]
    if parts:
        yield _batch(nodes(parts, ())[0], PARTIAL)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening (a sequence of first turns), from the empty one on.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by ``turn``, null first, and those
    that share a number by their digest; a null role or text is empty. ``conversations`` may list
    further conv_ids, for conversations without turns. Rows without a conv_id are left out.

    conv_id is the smallest conversation that starts with the opening, depth its turns, and
    parent_conv_id the conv_id of the opening one turn shorter. n_convs counts its conversations,
    n_children the openings one turn longer, and n_leaves those below it (itself included) that
    nothing continues. saved_tokens adds up, for it and all below, the words of its last turn times
    the conversations that need not repeat them. ends_sha256 is the hash of the conv_ids that end
    there, ascending and joined by commas.

    A conversation is held in one task as digests, never as texts.
    """
    scratch = Scratch(turns.sparkSession, "prefix-trie")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct(F.col("turn").cast("long").alias("turn"), digest.alias("id"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("t"))
    if conversations is not None:
        rows = rows.unionAll(conversations.select(F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["t"].dataType)))
    rows = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("ts"))
    keyed = scratch.store(rows.select("conv_id", F.unhex(F.array_join("ts.id", "")).alias("key"), F.col("ts.words").alias("words")), "keys")
    pieces = keyed.repartitionByRange("conv_id").sortWithinPartitions("conv_id").mapInArrow(_pieces, PIECE)
    pieces = scratch.store(pieces, "pieces")
    grown = scratch.store(pieces.repartitionByRange("key").sortWithinPartitions("key", "first").mapInArrow(_grow, PARTIAL), "grown")
    top = scratch.store(grown.where("words is not null").coalesce(1).mapInArrow(_finish, PARTIAL), "top")
    complete = grown.where("words is null").unionAll(top)
    names = complete.where("key is not null").select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
    names = scratch.store(names, "parents")  # two paths per tree at most
    columns = [c.split()[0] for c in NODE.split(", ")]
    waiting = complete.where("parent_key is not null").join(names, "parent_key").withColumn("parent_conv_id", F.col("parent"))
    return complete.where("parent_key is null").select(*columns).unionAll(waiting.select(*columns))
