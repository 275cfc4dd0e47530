"""Shared beginnings of conversations: a z-fast trie of their turns.

Conversations that begin with the same turns share the work of reading them.  Each
task puts its conversations, batch by batch, into a compacted trie.  A node is
hashed under its handle: the beginning whose length is the two-fattest number on the
node's edge, the one divisible by the largest power of two.  A binary search over
handles finds where a conversation leaves the trie, with look-ups that grow with the
logarithm of its turns.  Edges are then expanded into a row for each beginning, and
Spark adds up the rows of all tasks, so that a first turn that most conversations
share costs one row a task.

Only hashes of turns are moved and kept, never their texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatlens.llm.batches import small
from seatlens.llm.text import word_count
from seatlens.operators.skew import hot_keys, salted_join
from seatlens.session import stored

# Keys that a task's trie holds before its rows are passed on and a new one begins.
TRIE_KEYS = 500_000
# Conversation ids in one text before they are hashed.
JOINED_IDS = 20_000
# Turns of the same number are ordered by role, then by so much of their text.
ORDER_CHARS = 64
ROOT = b""
NOTHING = hashlib.sha256(b"").hexdigest()


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] divisible by the largest power of two."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Node:
    """A compacted node: the beginnings longer than its parent's, up to its own.

    `keys` and `words` belong to a conversation that goes through the node."""

    __slots__ = ("parent", "length", "keys", "words", "children", "convs", "smallest")

    def __init__(self, parent: Node | None, length: int, keys: list[bytes], words: list[int]) -> None:
        self.parent, self.length, self.keys, self.words = parent, length, keys, words
        self.children: dict[bytes, Node] = {}
        self.convs, self.smallest = 0, None

    @property
    def top(self) -> int:
        return self.parent.length if self.parent else -1

    @property
    def handle(self) -> bytes:
        return self.keys[two_fattest(self.top, self.length)]

    def count(self, convs: int, smallest: int) -> None:
        self.convs += convs
        self.smallest = smallest if self.smallest is None else min(self.smallest, smallest)


class ZFastTrie:
    """Conversations given as the keys of all their beginnings, the root's first."""

    def __init__(self) -> None:
        self.root = Node(None, 0, [ROOT], [0])
        self.handles: dict[bytes, Node] = {}
        self.held = 0

    def deepest(self, keys: list[bytes]) -> Node:
        """The longest beginning of the conversation that is a node."""
        low, high, node = 0, len(keys) - 1, self.root
        while low < high:
            middle = two_fattest(low, high)
            found = self.handles.get(keys[middle])
            if found is None:
                high = middle - 1
            elif found.length < len(keys) and found.keys[found.length] == keys[found.length]:
                low, node = found.length, found
            else:
                return found.parent
        return node

    def _add(self, parent: Node, length: int, keys: list[bytes], words: list[int]) -> Node:
        node = parent.children[keys[parent.length + 1]] = Node(parent, length, keys, words)
        self.handles[node.handle] = node
        return node

    def _split(self, node: Node, length: int) -> Node:
        """A new node on the edge above `node`."""
        del self.handles[node.handle]
        upper = self._add(node.parent, length, node.keys, node.words)
        node.parent = upper
        upper.children[node.keys[length + 1]] = node
        self.handles[node.handle] = node
        return upper

    def insert(self, conv_id: int, keys: list[bytes], words: list[int]) -> None:
        last, node = len(keys) - 1, self.deepest(keys)
        edge = node.children.get(keys[node.length + 1]) if node.length < last else None
        if edge is not None:
            low, high = node.length + 1, min(last, edge.length)
            while low < high:
                middle = (low + high + 1) // 2
                low, high = (middle, high) if edge.keys[middle] == keys[middle] else (low, middle - 1)
            node = self._split(edge, low)
        if node.length < last:
            node = self._add(node, last, keys, words)
            self.held += len(keys)
        node.count(1, conv_id)

    def expanded(self) -> Iterator[tuple]:
        """A row for each beginning, see BEGINNINGS."""
        order = [self.root]
        for node in order:
            order.extend(node.children.values())
        for node in reversed(order):
            if node.parent:
                node.parent.count(node.convs, node.smallest)
            for depth in range(node.top + 1, node.length + 1):
                above = node.keys[depth - 1] if depth else None
                inner = depth < node.length or bool(node.children)
                yield node.keys[depth], above, depth, node.words[depth], node.convs, node.smallest, inner


BEGINNINGS = pa.schema(
    [
        ("key", pa.binary()),
        ("above", pa.binary()),
        ("depth", pa.int64()),
        ("words", pa.int64()),
        ("n_convs", pa.int64()),
        ("conv_id", pa.int64()),
        ("inner", pa.bool_()),
    ]
)


def beginning_keys(turns: list[bytes]) -> list[bytes]:
    """A key for each beginning of a conversation, from the hashes of its turns."""
    keys = [ROOT]
    for turn in turns:
        keys.append(xxhash.xxh3_128_digest(keys[-1] + turn))
    return keys


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """conversations (conv_id, turn, role, text) -> (conv_id, turns), the hash and
    words of each turn in order.  Null turns come first; a null role or text is
    empty; repeated rows are repeated turns."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct(
        F.col("turn").cast("long").alias("turn"),
        role.alias("role"),
        F.substring(text, 1, ORDER_CHARS).alias("start"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("hash"),
        word_count(text).alias("words"),
    )
    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn")).where("conv_id is not null")
    in_order = F.sort_array(F.collect_list("turn"))
    return turns.groupBy("conv_id").agg(F.transform(in_order, lambda t: F.struct(t["hash"], t["words"])).alias("turns"))


def with_keys(turns: DataFrame) -> DataFrame:
    """(conv_id, turns) -> (conv_id, keys, words), the root's first."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            rows = batch.column(1).to_pylist()
            keys = pa.array([beginning_keys([t["hash"] for t in row]) for row in rows], pa.list_(pa.binary()))
            words = pa.array([[0, *(t["words"] for t in row)] for row in rows], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), keys, words], ["conv_id", "keys", "words"])

    return turns.select("conv_id", "turns").mapInArrow(add, "conv_id long, keys array<binary>, words array<long>")


def _beginnings(keyed: DataFrame) -> DataFrame:
    """All beginnings with the conversations that have them."""

    def rows(trie: ZFastTrie) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(zip(*trie.expanded()), BEGINNINGS)], schema=BEGINNINGS
        )

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = ZFastTrie()
        for batch in small(batches):
            for conversation in zip(*(column.to_pylist() for column in batch.columns)):
                trie.insert(*conversation)
            if trie.held > TRIE_KEYS:
                yield rows(trie)
                trie = ZFastTrie()
        if trie.root.convs or trie.root.children:
            yield rows(trie)

    found = keyed.select("conv_id", "keys", "words").mapInArrow(
        grow, "key binary, above binary, depth long, words long, n_convs long, conv_id long, inner boolean"
    )
    return found.groupBy("key", "above", "depth", "words").agg(
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.max("inner").alias("inner")
    )


def _ends(keyed: DataFrame) -> DataFrame:
    """SHA-256 of the ids, ascending, of the conversations that end at a key.

    The ids of each range are joined by their own task, and the joined texts are
    hashed one after the other, so not even a group of copies is held as a whole."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(key: bytes, ids: list[int]) -> pa.RecordBatch:
            columns = [pa.array([key]), pa.array([ids[0]]), pa.array([",".join(map(str, ids))])]
            return pa.RecordBatch.from_arrays(columns, ["key", "first", "ids"])

        key, ids = None, []
        for batch in batches:
            for at, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if ids and (at != key or len(ids) == JOINED_IDS):
                    yield row(key, ids)
                    ids = []
                key = at
                ids.append(conv_id)
        if ids:
            yield row(key, ids)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(key: bytes, state) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([key]), pa.array([state.hexdigest()])], ["key", "ends_sha256"])

        key, state = None, None
        for batch in batches:
            for at, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                if at == key:
                    state.update(b",")
                else:
                    if state:
                        yield row(key, state)
                    key, state = at, hashlib.sha256()
                state.update(ids.as_py().encode())
        if state:
            yield row(key, state)

    ends = keyed.select(F.element_at("keys", -1).alias("key"), "conv_id")
    joined = ends.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    joined = joined.mapInArrow(join, "key binary, first long, ids string")
    in_order = joined.repartition("key").sortWithinPartitions("key", "first").select("key", "ids")
    return in_order.mapInArrow(digest, "key binary, ends_sha256 string")


def _sum(name: str) -> Column:
    return F.sum(name).alias(name)


def prefix_trie(turns: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations (conv_id, turns) of
    conversation_turns -> (conv_id, depth, parent_conv_id, n_convs, n_children,
    n_leaves, saved_tokens, ends_sha256).

    conv_id is the smallest conversation with the beginning and depth its number of
    turns; the root has depth 0 and every conversation, also those without turns.
    n_leaves counts the beginnings from here on that nothing continues, and
    saved_tokens the words that need not be read again when each beginning from here
    on is read once.  Without conversations there is no row.

    The beginnings that one conversation is the smallest of are its longest ones.
    Sums over all that follows a beginning are therefore sums over conversations:
    each adds what it holds itself from there on."""
    keyed = stored(with_keys(turns), "conversation-keys")
    found = stored(_beginnings(keyed), "beginnings")
    nodes = found.withColumns(
        {"n_leaves": (~F.col("inner")).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("words")}
    )
    owners = nodes.groupBy("conv_id").agg(F.min("depth").cast("int").alias("top"), _sum("n_leaves"), _sum("saved_tokens"))
    higher = (
        owners.where("top > 0")
        .join(keyed.select("conv_id", "keys"), "conv_id")
        .select(F.explode(F.slice("keys", F.lit(1), F.col("top"))).alias("key"), F.lit(0).alias("n_children"), "n_leaves", "saved_tokens")
    )
    children = nodes.where("depth > 0").select(F.col("above").alias("key"), F.lit(1), F.lit(0), F.lit(0))
    sums = ["n_children", "n_leaves", "saved_tokens"]
    below = higher.union(children).groupBy("key").agg(*[F.sum(c).alias(f"more_{c}") for c in sums])
    onwards = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    own = {"n_children": F.lit(0), "n_leaves": F.sum("n_leaves").over(onwards), "saved_tokens": F.sum("saved_tokens").over(onwards)}
    parents = found.select(F.col("key").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    whole = nodes.withColumns(own).join(below, "key", "left").join(_ends(keyed), "key", "left")
    return salted_join(whole, parents, ["above"], "left", hot=hot_keys(found, ["above"])).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        *[(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).cast("long").alias(c) for c in sums],
        F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256"),
    )
