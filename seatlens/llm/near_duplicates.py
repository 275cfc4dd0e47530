"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function ranks the shingles of every document; the k smallest hashes
are its sketch.  Inverted lists of the retained values give the candidates:

* Documents with the same shingle set form a class, and classes, not
  documents, are compared, so thousands of copies cost as much as one.
* Two similar sets share at least `least_overlap` retained values.  It is
  therefore enough to list each sketch under its rarest values, which keeps
  passages that many documents share out of the lists.
* A long list is not expanded into pairs.  Its members are compared with one
  hub, the set that shares most of its values.  Where that leaves the list in
  several parts, its members are compared in blocks, by matrix products of
  their full sets; only the links that connect them leave the task.

The sketch of the union estimates the similarity of each candidate pair, and
exact intersection and union sizes of the full sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, sqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatlens.llm.batches import small
from seatlens.llm.components import connected_components
from seatlens.session import stored

# Classes whose ids are broadcast to find their texts again, at most.
MAX_BROADCAST_CLASSES = 500_000
# Lists up to this length are expanded into pairs.
SHORT_LIST = 8
# Shingle hashes and sets in a block of a long list; two blocks meet in a task,
# which holds a matrix of its sets by its sets.
BLOCK_HASHES = 500_000
BLOCK_SETS = 2000
MATRIX_COLUMNS = 2048
WORD_CACHE = 200_000


@dataclass(frozen=True)
class Similarity:
    """Documents are linked when 100 * |A and B| >= percent * |A or B| over
    their distinct shingles of `words` words; `sketch` values are retained."""

    words: int = 5
    percent: int = 80
    sketch: int = 64

    def least_overlap(self, size: int) -> int:
        """Retained values two linked sketches of this size share, up to a
        chance of about one in a million."""
        p = self.percent / 100
        return max(1, floor(size * p - 5 * sqrt(size * p * (1 - p))))

    def list_values(self, size: int) -> int:
        """Rarest values to list a sketch under so that linked ones meet."""
        whole = -(-self.percent * size // 100)
        return size - min(whole, self.least_overlap(self.sketch)) + 1


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORD_CACHE:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_MIX = [np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)]


def shingle_hashes(text: str | None, width: int, words: dict[bytes, int]) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of the whole text, A-Z
    lower-cased.  Fewer words than a shingle form one; no words, none."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return np.empty(0, np.int64)
    codes = np.fromiter(map(words.__getitem__, tokens), np.uint64, len(tokens))
    width = min(width, len(codes))
    mixed = np.full(len(codes) - width + 1, width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ codes[k : k + len(mixed)]) * _MIX[0]
        mixed ^= mixed >> np.uint64(29)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * _MIX[1]
    mixed = (mixed ^ (mixed >> np.uint64(27))) * _MIX[2]
    return np.unique((mixed ^ (mixed >> np.uint64(31))).view(np.int64))


def _set_key(hashes: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(hashes.tobytes())


def _list_column(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, pa.int64()))


def _text_key() -> Column:
    return F.xxhash64("text").alias("text_key")


def sketch_documents(docs: DataFrame, rule: Similarity) -> DataFrame:
    """docs (doc_id, text) -> (doc_id, text_key, n_shingles, set_key, sketch)."""

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _WordHashes()
        for batch in small(batches):
            sizes, keys, kept = [], [], []
            for text in batch.column(1):
                hashes = shingle_hashes(text.as_py(), rule.words, words)
                sizes.append(len(hashes))
                keys.append(_set_key(hashes) if len(hashes) else None)
                kept.append(hashes[: rule.sketch].copy())
            columns = [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), _list_column(kept)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "n_shingles", "set_key", "sketch"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", _text_key()).mapInArrow(
        sketches, "doc_id long, text_key long, n_shingles long, set_key binary, sketch array<long>"
    )


def _list_entries(classes: DataFrame, rule: Similarity) -> DataFrame:
    """Classes (set_key, n_shingles, sketch) under their rarest shared values:
    (value, holders, set_key, n_shingles, shared)."""
    values = classes.select(F.explode("sketch").alias("value"))
    shared = stored(values.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1"), "sketch-values")
    limits = F.array(*[F.lit(rule.list_values(n) if n else 0) for n in range(rule.sketch + 1)])
    listed = (
        classes.select("set_key", "n_shingles", F.size("sketch").alias("kept"), F.explode("sketch").alias("value"))
        .join(shared, "value")
        .groupBy("set_key", "n_shingles", "kept")
        .agg(F.sort_array(F.collect_list(F.struct("holders", "value"))).alias("found"))
        .withColumn("shared", F.size("found"))
        # Values only one class holds are the rarest; they use up places first.
        .withColumn("places", F.element_at(limits, F.col("kept") + 1) - (F.col("kept") - F.col("shared")))
        .where("places > 0")
    )
    return listed.select(
        "set_key", "n_shingles", "shared", F.explode(F.slice("found", F.lit(1), F.col("places"))).alias("entry")
    ).select("entry.value", "entry.holders", "set_key", "n_shingles", "shared")


def _full_sets(docs: DataFrame, wanted: DataFrame, rule: Similarity) -> DataFrame:
    """Shingle sets of the wanted classes (doc_id, set_key) -> (set_key, hashes)."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _WordHashes()
        for batch in small(batches):
            found = [shingle_hashes(text.as_py(), rule.words, words) for text in batch.column(1)]
            right = [k for k, h in enumerate(found) if _set_key(h) == batch.column(0)[k].as_py()]
            hashes = _list_column([found[k] for k in right])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(right, pa.int64())), hashes], ["set_key", "hashes"])

    wanted = wanted.select(F.col("doc_id").alias("wanted_id"), "set_key")
    if wanted.count() <= MAX_BROADCAST_CLASSES:
        wanted = F.broadcast(wanted)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return (
        texts.join(wanted, texts.doc_id.eqNullSafe(wanted.wanted_id))
        .select("set_key", "text")
        .mapInArrow(sets, "set_key binary, hashes array<long>")
        .dropDuplicates(["set_key"])
    )


def _with_both(pairs: DataFrame, sets: DataFrame, values: Column) -> DataFrame:
    """Pairs (a, b) with the values of either set as x and y."""
    left = sets.select(F.col("set_key").alias("a"), values.alias("x"))
    return pairs.select("a", "b").join(left, "a").join(left.toDF("b", "y"), "b")


def _verified(pairs: DataFrame, sets: DataFrame, rule: Similarity) -> DataFrame:
    """Candidate pairs (a, b) whose union sketch and then full sets agree.  Full sets
    are fetched only for the pairs that their sketches leave."""
    k = rule.sketch
    union = F.slice(F.sort_array(F.array_union("x", "y")), 1, k)
    hits = F.size(F.array_intersect(F.array_intersect("x", "y"), union))
    needed = F.array(*[F.lit(rule.least_overlap(n)) for n in range(k + 1)])
    likely = _with_both(pairs, sets, F.slice("hashes", 1, k)).where(hits >= F.element_at(needed, F.size(union) + 1))
    common = F.size(F.array_intersect("x", "y"))
    both = _with_both(stored(likely.select("a", "b"), "likely-pairs"), sets, F.col("hashes"))
    return both.where(100 * common >= rule.percent * (F.size("x") + F.size("y") - common)).select("a", "b")


def _pair(left: str, right: str) -> list[Column]:
    return [F.least(left, right).alias("a"), F.greatest(left, right).alias("b")]


def _similar_size(one: str, other: str, rule: Similarity) -> Column:
    return 100 * F.least(one, other) >= rule.percent * F.greatest(one, other)


def _short_list_pairs(entries: DataFrame, rule: Similarity) -> DataFrame:
    short = entries.where(F.col("holders") <= SHORT_LIST).select("value", "set_key", "n_shingles")
    other = short.toDF("value", "other", "other_shingles")
    met = short.join(other, "value").where("set_key < other").where(_similar_size("n_shingles", "other_shingles", rule))
    return met.select(*_pair("set_key", "other")).distinct()


def _linked_classes(entries: DataFrame, sets: DataFrame, rule: Similarity) -> DataFrame:
    """Components (node, component) of the classes on the lists."""
    long = entries.where(F.col("holders") > SHORT_LIST)
    hubs = long.groupBy("value").agg(F.max(F.struct("shared", "set_key", "n_shingles")).alias("hub"))
    met = stored(
        long.join(hubs, "value")
        .where("set_key <> hub.set_key")
        .select(*_pair("set_key", "hub.set_key"), _similar_size("n_shingles", "hub.n_shingles", rule).alias("similar_size"))
        .distinct(),
        "hub-pairs",
    )
    pairs = _short_list_pairs(entries, rule).unionByName(met.where("similar_size").select("a", "b")).distinct()
    links = stored(_verified(pairs, sets, rule), "similar-sets")
    if met.isEmpty():
        return connected_components(links)
    open_groups = _open_groups(connected_components(met), connected_components(links), sets)
    return connected_components(links.unionByName(stored(_compared(open_groups, sets, rule), "similar-in-groups")))


def _blocks(hashes: Column, sets: Column) -> Column:
    """Blocks that keep to both bounds."""
    return F.ceil(F.greatest(hashes / BLOCK_HASHES, sets / BLOCK_SETS)).cast("int")


def _open_groups(groups: DataFrame, parts: DataFrame, sets: DataFrame) -> DataFrame:
    """Members of the groups that share long lists but are not yet linked as a
    whole, cut into blocks: (set_key, cell, block).

    Members of a group's largest linked part need no comparison among each
    other, so their blocks meet only the blocks of the rest."""
    members = (
        groups.toDF("set_key", "group")
        .join(parts.toDF("set_key", "part"), "set_key", "left")
        .join(sets.select("set_key", F.size("hashes").alias("hashes")), "set_key")
        .select("set_key", "group", F.coalesce("part", "set_key").alias("part"), "hashes")
    )
    by_part = members.groupBy("group", "part").agg(F.sum("hashes").alias("hashes"), F.count("*").alias("sets"))
    by_group = by_part.groupBy("group").agg(
        F.count("*").alias("parts"),
        F.sum("hashes").alias("hashes"),
        F.sum("sets").alias("sets"),
        F.max(F.struct("hashes", "part", "sets")).alias("main"),
    )
    main_blocks = _blocks(F.col("main.hashes"), F.col("main.sets"))
    sized = by_group.where("parts > 1").withColumn("main_blocks", F.when(main_blocks > 1, main_blocks).otherwise(0))

    def rest(name: str) -> Column:
        return F.col(name) - F.when(F.col("main_blocks") > 0, F.col(f"main.{name}")).otherwise(0)

    sized = sized.select(
        "group", F.col("main.part").alias("main"), "main_blocks", _blocks(rest("hashes"), rest("sets")).alias("rest_blocks")
    )
    in_main = (F.col("part") == F.col("main")) & (F.col("main_blocks") > 0)
    spread = F.xxhash64("set_key")
    block = F.when(in_main, F.col("rest_blocks") + F.pmod(spread, F.greatest("main_blocks", F.lit(1)))).otherwise(
        F.pmod(spread, F.greatest("rest_blocks", F.lit(1)))
    )
    last = F.col("rest_blocks") + F.when(in_main, 0).otherwise(F.col("main_blocks")) - 1
    return (
        members.join(sized, "group")
        .select("set_key", "group", block.cast("int").alias("block"), F.explode(F.sequence(F.lit(0), last)).alias("other"))
        .select("set_key", "block", F.xxhash64("group", F.least("block", "other"), F.greatest("block", "other")).alias("cell"))
    )


def lowest_linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the lowest index it is connected to, by exact overlaps of
    all pairs, counted as products of the sets' membership matrix."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = holders[column] > 1
    owner, column = owner[shared], np.cumsum(holders > 1)[column[shared]] - 1
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int((holders > 1).sum()), MATRIX_COLUMNS):
        low, high = np.searchsorted(column, [first, first + MATRIX_COLUMNS])
        part = np.zeros((len(sets), MATRIX_COLUMNS), np.float32)
        part[owner[low:high], column[low:high] - first] = 1
        common += part @ part.T
    near = np.empty(common.shape, bool)
    for k, row in enumerate(common):
        near[k] = 100 * row >= percent * (sizes[k] + sizes - row)
    del common
    root = np.arange(len(sets))
    while True:
        low = np.minimum(root, np.min(np.broadcast_to(root, near.shape), axis=1, where=near, initial=len(sets)))
        low = low[low]
        if (low == root).all():
            return root
        root = low


def _compared(open_groups: DataFrame, sets: DataFrame, rule: Similarity) -> DataFrame:
    """Links (a, b) that connect what is similar within each cell."""
    cells = open_groups.join(sets, "set_key")
    sizes = open_groups.join(sets.select("set_key", F.size("hashes").alias("n")), "set_key")
    hashes, rows = sizes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    parts = max(1, hashes // (4 * BLOCK_HASHES), rows // (4 * BLOCK_SETS))

    def compare(group: pa.Table) -> pa.Table:
        cells = group["cell"].to_numpy()
        order = np.argsort(cells, kind="stable")
        links: tuple[list[bytes], list[bytes]] = ([], [])
        for rows in np.split(order, np.flatnonzero(np.diff(cells[order])) + 1):
            cell = group.take(pa.array(rows))
            hashes = cell["hashes"].combine_chunks()
            ends = np.cumsum(hashes.value_lengths().to_numpy())
            root = lowest_linked(np.split(hashes.flatten().to_numpy(), ends[:-1]), rule.percent)
            linked = np.flatnonzero(root != np.arange(len(root)))
            for found, at in zip(links, (linked, root[linked]), strict=True):
                found += cell["set_key"].take(pa.array(at)).to_pylist()
        return pa.table([pa.array(found, pa.binary()) for found in links], ["a", "b"])

    return (
        cells.withColumn("task", F.pmod("cell", F.lit(parts)))
        .select("task", "cell", "set_key", "hashes")
        .groupBy("task")
        .applyInArrow(compare, "a binary, b binary")
    )


def near_duplicate_groups(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """docs (doc_id, text, ...) -> (doc_id, text_key, n_shingles, component_id,
    kept), a row for each row of docs.

    component_id is the smallest doc_id reachable over links, and kept marks
    that document.  Null, empty or blank texts have no shingles, link with
    nothing and are kept.  Rows that repeat a doc_id are compared by their own
    texts (text_key is a hash of the text); of different texts under one doc_id
    in a group, one is kept.  A null doc_id counts as the smallest.  Other
    columns are ignored.
    """
    sketched = stored(sketch_documents(docs, rule), "sketches")
    classes = (
        sketched.where("n_shingles > 0")
        .groupBy("set_key")
        .agg(
            F.min(F.struct("doc_id", "text_key")).alias("first"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("sketch").alias("sketch"),
        )
    )
    classes = stored(classes, "shingle-classes")
    entries = stored(_list_entries(classes, rule), "sketch-lists")
    wanted = classes.join(entries.select("set_key").distinct(), "set_key", "left_semi").select("first.doc_id", "set_key")
    sets = stored(_full_sets(docs, wanted, rule), "shingle-sets")
    parts = _linked_classes(entries, sets, rule)
    placed = classes.select("set_key", "first").join(parts.withColumnRenamed("node", "set_key"), "set_key", "left")
    placed = placed.withColumn("component", F.coalesce("component", "set_key"))
    names = placed.groupBy("component").agg(F.min("first").alias("first_of_group"))
    named = placed.join(names, "component").select("set_key", "first_of_group")
    own = F.struct("doc_id", "text_key")
    first = F.coalesce("first_of_group", own)
    return sketched.join(named, "set_key", "left").select(
        "doc_id", "text_key", "n_shingles", first["doc_id"].alias("component_id"), own.eqNullSafe(first).alias("kept")
    )


def one_of_each_group(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """The rows of docs that near_duplicate_groups keeps, all columns as they
    are; of fully repeated documents with words one row stays."""
    groups = stored(near_duplicate_groups(docs, rule), "near-duplicates")
    gone = groups.where(~F.col("kept")).select(F.col("doc_id").alias("gone_id"), F.col("text_key").alias("gone_key")).distinct()
    if gone.count() <= MAX_BROADCAST_CLASSES:
        gone = F.broadcast(gone)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("doc_id").cast("long").alias("doc_id"), _text_key())
    rows = rows.join(gone, rows.doc_id.eqNullSafe(gone.gone_id) & rows.text_key.eqNullSafe(gone.gone_key), "left_anti")
    repeated = groups.where("kept and n_shingles > 0").groupBy("doc_id", "text_key").count().where("count > 1")
    if repeated.isEmpty():
        return rows.select("row.*")

    def has_words(text: str) -> Column:
        return F.coalesce(F.col(text).rlike(r"[^\x09-\x0D ]"), F.lit(False))

    once = rows.where(has_words("row.text")).dropDuplicates(["doc_id", "text_key"]).select("row.*")
    return once.unionByName(docs.where(~has_words("text")))
