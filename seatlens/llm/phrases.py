"""Phrases whose words belong together, mined as relations of occurrences (SETM).

An occurrence relation holds, for each document and in order, the positions at which
frequent phrases of one length begin.  Positions count on over the whole text and
skip one number between pieces, so two rows of neighbouring positions lie in the same
piece.  Each longer relation comes from a merge join of the one before with itself at
the next position: two frequent phrases that overlap in all but one word.  Its groups
are counted over all documents, occurrences of infrequent groups are dropped by a
semi-join, and what is left is stored, sorted as it was, for the next length.

Groups are counted in two steps.  The first sends only a part of each group's number,
three bytes or so, which is enough to tell nearly all infrequent groups; the second
counts the others exactly.

Semi-joins test a table of bits of fixed size, which every task can hold.  It never
loses a frequent group; in a corpus so large that the table fills up it only lets more
infrequent ones pass, and exact counts then drop them.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatlens.llm.batches import send_few_rows, small
from seatlens.operators.skew import salted_join
from seatlens.session import stored

# Binary digits of the number of bits in a semi-join's table: 8 MB.
TABLE_DIGITS = 26
# Words, or occurrences, that a task counts before it passes the counts on.
COUNTED_WORDS = 200_000
COUNTED_ROWS = 500_000
# Counts of groups travel in rows of 1,024 ranges, by the first bits of a group.
RANGE_DIGITS = 10
WORD_CACHE = 100_000
UNKNOWN = "und"
SCORE_OF_ONE = 1_000_000

BREAK = b"\xff"  # in no UTF-8 text
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\r\x0b\x0c", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9)


@dataclass(frozen=True)
class PhraseRules:
    """Phrases of 2 to `words` words that occur `least` times or more; one inside a
    longer phrase that makes up `covered` percent of its occurrences is dropped, and
    the `top` best of each language are returned."""

    words: int = 4
    least: int = 30
    covered: int = 80
    top: int = 2000


def words_and_breaks(text: str | None) -> list[bytes]:
    """The words of a text in order, A-Z lower-cased, with BREAK between pieces."""
    return (text or "").encode("utf-8", "replace").translate(_LOWER).replace(b"\n", b" " + BREAK + b" ").split()


def count_words(docs: DataFrame) -> DataFrame:
    """docs (lang, text) -> (lang, word, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, words in found.items():
                words.pop(BREAK, None)
                columns = [pa.array([lang] * len(words), pa.string()), pa.array(words.keys(), pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(words.values(), pa.int64())], ["lang", "word", "n"])
            found.clear()

        for batch in small(batches):
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found[lang].update(words_and_breaks(text.as_py()))
            if sum(map(len, found.values())) > COUNTED_WORDS:
                yield from counted()
        yield from counted()

    return docs.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


class GroupTable:
    """A table of bits for semi-joins with a set of groups."""

    def __init__(self, groups: DataFrame) -> None:
        """The table of the column `group`; each row collected holds 64 bits."""
        self.unused = 64 - TABLE_DIGITS
        slot = F.shiftrightunsigned("group", self.unused)
        bit = F.expr("shiftleft(1L, cast(slot & 63 as int))")
        rows = groups.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("row")).agg(F.bit_or(bit).alias("bits"))
        found = rows.toArrow()
        self.rows = np.zeros(1 << (TABLE_DIGITS - 6), np.uint64)
        self.rows[found["row"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)

    def has(self, groups: np.ndarray) -> np.ndarray:
        slots = groups.view(np.uint64) >> np.uint64(self.unused)
        return (self.rows[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) > 0


def joined_group(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The group of a phrase, from those of all but its last and first word."""
    value = left.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ right.view(np.uint64)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        value = (value ^ (value >> np.uint64(30))) * np.uint64(factor)
    return (value ^ (value >> np.uint64(31))).view(np.int64)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORD_CACHE:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def word_groups(lang: str, words: list[bytes], hashes: dict[bytes, int]) -> np.ndarray:
    """The groups of single words."""
    found = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    return joined_group(np.full(len(words), xxhash.xxh3_64_intdigest(lang), np.uint64), found)


def _group_of_word(lang: pa.Array, word: pa.Array) -> pa.Array:
    hashes = _WordHashes()
    rows = zip(lang.to_pylist(), word.to_pylist())
    return pa.array([int(word_groups(a, [b.encode()], hashes)[0]) for a, b in rows], pa.int64())


RELATION = "position array<int>, group array<long>"


def _relation(lengths: np.ndarray, position: np.ndarray, group: np.ndarray) -> pa.RecordBatch:
    offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))
    columns = [pa.array(position, pa.int32()), pa.array(group, pa.int64())]
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(offsets, c) for c in columns], ["position", "group"])


def word_occurrences(docs: DataFrame, frequent: GroupTable) -> DataFrame:
    """The relation of frequent words: docs (lang, text) -> RELATION."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in small(batches):
            positions, groups = [], []
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = words_and_breaks(text.as_py())
                group = word_groups(lang, words, hashes)
                known = frequent.has(group) & (group != word_groups(lang, [BREAK], hashes))
                positions.append(np.flatnonzero(known))
                groups.append(group[positions[-1]])
            if groups:
                yield _relation([len(g) for g in groups], np.concatenate(positions), np.concatenate(groups))

    return docs.mapInArrow(find, RELATION)


def _merge_join(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Rows of the relation joined at the next position of the same document:
    (document, position, left group, right group)."""
    lengths = batch.column(0).value_lengths().to_numpy()
    document = np.repeat(np.arange(len(lengths)), lengths)
    position, group = (c.flatten().to_numpy() for c in batch.columns)
    meets = np.flatnonzero((position[1:] == position[:-1] + 1) & (document[1:] == document[:-1]))
    return document[meets], position[meets], group[meets], group[meets + 1]


def longer_occurrences(relation: DataFrame, frequent: GroupTable) -> DataFrame:
    """The relation of the phrases one word longer, semi-joined with the frequent."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            document, position, left, right = _merge_join(batch)
            group = joined_group(left, right)
            kept = frequent.has(group)
            yield _relation(np.bincount(document[kept], minlength=batch.num_rows), position[kept], group[kept])

    return relation.mapInArrow(join, RELATION)


def _add_up(group: np.ndarray, columns: Sequence[np.ndarray], n: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each group once, in order: (group, the columns of one of its rows, the sum of n)."""
    order = np.argsort(group)
    group = group[order]
    first = np.flatnonzero(np.concatenate([group[:1] == group[:1], group[1:] != group[:-1]]))
    total = np.add.reduceat(n[order], first) if len(first) else n
    return group[first], *(c[order[first]] for c in columns), total


def _packed(group: np.ndarray, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """One row for each range of the ordered groups, which holds their columns as lists."""
    ranges, starts = np.unique(group >> np.uint64(64 - RANGE_DIGITS), return_index=True)
    offsets = pa.array(np.append(starts, len(group)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, c) for c in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(ranges.astype(np.int32)), *lists], ["range", *columns])


def _sums(packed: DataFrame, unpack: Callable[[pa.RecordBatch], list[np.ndarray]], least: int, names: list[str]) -> DataFrame:
    """The groups of packed rows whose n add up to `least` or more.  A task holds the
    different groups of one range at a time."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def frequent(rows: Sequence[np.ndarray]) -> pa.RecordBatch:
            kept = rows[-1] >= least
            return pa.RecordBatch.from_arrays([pa.array(r[kept].view(np.int64)) for r in rows], names)

        held = None
        for batch in batches:
            rows = unpack(batch)
            if held is not None:
                rows = [np.concatenate(c) for c in zip(held, rows)]
            rows = _add_up(rows[0], rows[1:-1], rows[-1])
            last = np.uint64(batch.column(0)[-1].as_py()) << np.uint64(64 - RANGE_DIGITS)
            ended = np.searchsorted(rows[0], last)
            yield frequent([r[:ended] for r in rows])
            held = [r[ended:] for r in rows]
        if held is not None:
            yield frequent(held)

    return packed.repartition("range").sortWithinPartitions("range").mapInArrow(add, ", ".join(f"{n} long" for n in names))


def _perhaps_frequent(relation: DataFrame, least: int) -> DataFrame:
    """Groups of the phrases one word longer, known by their first 32 bits only: all
    that occur `least` times or more, and a few that share these bits with others."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            start, n = np.unique(np.concatenate(waiting), return_counts=True)
            waiting.clear()
            # The range holds the first 10 bits; 6 more that hardly change from one group
            # to the next compress well apart from the last 16.
            high, low = (start >> np.uint32(16)) & np.uint32(63), start.astype(np.uint16).view(np.int16)
            columns = {"high": pa.array(high.astype(np.int8)), "low": pa.array(low)}
            columns["n"] = pa.array(np.minimum(n, least).astype(np.int32))
            return _packed(start.astype(np.uint64) << np.uint64(32), columns)

        for batch in small(batches):
            _, _, left, right = _merge_join(batch)
            waiting.append((joined_group(left, right).view(np.uint64) >> np.uint64(32)).astype(np.uint32))
            if sum(map(len, waiting)) > 4 * COUNTED_ROWS:
                yield counted()
        if waiting:
            yield counted()

    def unpack(batch: pa.RecordBatch) -> list[np.ndarray]:
        first = np.repeat(batch.column(0).to_numpy(), batch.column(1).value_lengths().to_numpy()).astype(np.uint64)
        high, low, n = (c.flatten().to_numpy() for c in batch.columns[1:])
        start = first << np.uint64(22) | high.astype(np.uint64) << np.uint64(16) | low.view(np.uint16).astype(np.uint64)
        return [start << np.uint64(32), n.astype(np.int64)]

    packed = relation.mapInArrow(count, "range int, high array<tinyint>, low array<smallint>, n array<int>")
    return _sums(packed, unpack, least, ["group", "n"])


def _frequent_pairs(relation: DataFrame, table: GroupTable, least: int) -> DataFrame:
    """The phrases one word longer that occur `least` times or more, all of them in the
    table: (group, left, right, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, ...]] = []

        def counted() -> pa.RecordBatch:
            group, left, right = (np.concatenate(c) for c in zip(*waiting))
            waiting.clear()
            group, left, right, n = _add_up(group.view(np.uint64), [left, right], np.ones(len(group), np.int64))
            return _packed(group, {"left": pa.array(left), "right": pa.array(right), "n": pa.array(n)})

        for batch in small(batches):
            _, _, left, right = _merge_join(batch)
            group = joined_group(left, right)
            kept = table.has(group)
            waiting.append((group[kept], left[kept], right[kept]))
            if sum(len(w[0]) for w in waiting) > COUNTED_ROWS:
                yield counted()
        if waiting:
            yield counted()

    def unpack(batch: pa.RecordBatch) -> list[np.ndarray]:
        left, right, n = (c.flatten().to_numpy() for c in batch.columns[1:])
        return [joined_group(left, right).view(np.uint64), left, right, n]

    packed = relation.mapInArrow(count, "range int, left array<long>, right array<long>, n array<long>")
    return _sums(packed, unpack, least, ["group", "left", "right", "n"])


def _named(pairs: DataFrame, shorter: DataFrame) -> DataFrame:
    """Frequent phrases (group, left, right, n) with what the shorter ones inside
    them know: lang, words, and how often the first and the last 1, 2, ... words
    occur (heads, tails)."""
    left = shorter.select(F.col("group").alias("left"), "lang", "words", "heads")
    right = shorter.select(F.col("group").alias("right"), F.element_at("words", -1).alias("last"), "tails")
    both = salted_join(salted_join(pairs, left, ["left"]), right, ["right"])
    return both.select(
        "group",
        "left",
        "right",
        "n",
        "lang",
        F.array_append("words", F.col("last")).alias("words"),
        *[F.array_append(c, F.col("n")).alias(c) for c in ("heads", "tails")],
    )


def _weakest_cut(words: int) -> Column:
    """The cut of a phrase into two parts that scores lowest: (score, k, l, r)."""
    cuts = []
    for k in range(1, words):
        first, rest = f"heads[{k - 1}]", f"tails[{words - k - 1}]"
        # The product can pass 64 bits; decimals divide without rounding.
        score = f"cast(n as decimal(19, 0)) * {2 * SCORE_OF_ONE} div cast({first} + {rest} as decimal(20, 0))"
        cuts.append(f"struct({score} as score, {k} as k, {first} as l, {rest} as r)")
    return F.array_min(F.expr(f"array({', '.join(cuts)})"))


def mine_phrases(docs: DataFrame, rules: PhraseRules = PhraseRules()) -> DataFrame:
    """docs (lang, text, ...) -> (lang, rank, phrase, a, l, r, n, score), the best
    phrases of each language.

    a, l and r count the phrase and the two parts of its weakest cut, n all words of
    the language; the score is 2 a / (l + r) in millionths, rounded down.  Languages
    are told apart; a null one is `und`, a null text empty, and repeated documents
    count each time.  Phrases do not reach over . , ; : ! ? or line breaks."""
    send_few_rows(docs.sparkSession)
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), "text")
    # The many rare words of a language share one row, whose word is null.
    frequent_word = F.when(F.col("n") >= rules.least, F.col("word")).alias("word")
    words = stored(count_words(docs).groupBy("lang", frequent_word).agg(F.sum("n").alias("n")), "word-counts")
    shorter = stored(
        words.where("word is not null").select(
            F.arrow_udf(_group_of_word, "long")("lang", "word").alias("group"),
            "lang",
            F.array("word").alias("words"),
            F.array("n").alias("heads"),
            F.array("n").alias("tails"),
        ),
        "frequent-words",
    )
    relation = stored(word_occurrences(docs, GroupTable(shorter)), "occurrences-1", compression="zstd")
    found = []
    for length in range(2, rules.words + 1):
        frequent = GroupTable(_perhaps_frequent(relation, rules.least))
        pairs = stored(_frequent_pairs(relation, frequent, rules.least), f"frequent-pairs-{length}")
        shorter = stored(_named(pairs, shorter), f"phrases-{length}")
        found.append(shorter)
        if length < rules.words:
            relation = stored(longer_occurrences(relation, frequent), f"occurrences-{length}", compression="zstd")
    candidates = []
    for length, phrases in enumerate(found, 2):
        scored = phrases.withColumn("cut", _weakest_cut(length))
        if length < rules.words:
            # Any longer phrase around this one holds one that is a word longer and
            # at least as frequent.
            longer = found[length - 1].select(F.explode(F.array("left", "right")).alias("group"), F.col("n").alias("around"))
            scored = scored.join(longer.groupBy("group").agg(F.max("around").alias("around")), "group", "left")
            scored = scored.where(F.coalesce(100 * F.col("around") < rules.covered * F.col("n"), F.lit(True)))
        candidates.append(scored.select("lang", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"), "cut"))
    every = candidates[0]
    for more in candidates[1:]:
        every = every.unionByName(more)
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = every.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= rules.top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
