"""Mixing sources to target weights in blocks of fixed length.

The words of each source are packed into blocks of equal length, in a fixed
order of its documents.  Every output shard draws how many blocks it takes from
each source (a multinomial draw over what the mix still owes the sources).  The
draws of a source are numbered through; each number is mapped to a block by a
pseudorandom permutation of the source's block numbers, a new one for every
pass over the source, and joined to the block by its number.  Only numbers are
shuffled, never texts, and no task sees a whole source.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatlens.llm.batches import in_parts
from seatlens.llm.text import WORD, word_count
from seatlens.session import stored

STRIP_ROWS = 50_000
DRAWS_PER_ROW = 10_000
DRAWS_PER_TASK = 50_000


@dataclass(frozen=True)
class Mix:
    """Weights repeat over the sources in code-point order, null last.  The mix
    takes `share` of all words, and at most `most` times a source's words."""

    weights: tuple[float, ...] = (5, 2, 1)
    share: float = 1.5
    most: float = 2.0
    block_words: int = 256
    shards: int = 256
    seed: int = 11


@dataclass(frozen=True)
class SourceShare:
    number: int
    source: str | None
    words: int
    target: float

    def draws(self, block: int) -> tuple[int, int]:
        """Blocks to take so that their words meet the target, and how many
        words of the last one.  A pass ends with the source's short block."""
        wanted = round(self.target)
        passes, rest = divmod(wanted, self.words) if self.words else (0, 0)
        last = -(-rest // block)
        blocks = -(-self.words // block)
        if not last:
            return passes * blocks, block
        return passes * blocks + last, rest - (last - 1) * block


def source_shares(words: Sequence[tuple[str | None, int]], mix: Mix) -> list[SourceShare]:
    """Targets by weight; what a source cannot give is shared by the others."""
    ordered = sorted(words, key=lambda s: (s[0] is None, s[0] or ""))
    weight = [mix.weights[k % len(mix.weights)] for k in range(len(ordered))]
    total = mix.share * sum(n for _, n in ordered)
    full: set[int] = set()
    while True:
        left = total - sum(mix.most * ordered[k][1] for k in full)
        open_weight = sum(w for k, w in enumerate(weight) if k not in full)
        target = [mix.most * n if k in full else left * weight[k] / open_weight for k, (_, n) in enumerate(ordered)]
        above = {k for k, t in enumerate(target) if k not in full and t > mix.most * ordered[k][1]}
        if not above:
            return [SourceShare(k, s, n, float(t)) for k, ((s, n), t) in enumerate(zip(ordered, target, strict=True))]
        full |= above


def shard_draws(blocks: Sequence[int], mix: Mix) -> list[tuple[int, int, int, int]]:
    """(shard, source number, first draw, draws): multinomial counts for each
    shard out of what remains, so that the sources' totals come out exactly."""
    rng = np.random.default_rng(mix.seed)
    left, done, rows = np.array(blocks, np.int64), np.zeros(len(blocks), np.int64), []
    for shard in range(mix.shards):
        total = int(left.sum())
        if not total:
            break
        size = -(-total // (mix.shards - shard))
        counts = left if size >= total else np.minimum(rng.multinomial(size, left / total), left)
        rows += [(shard, k, int(done[k]), int(n)) for k, n in enumerate(counts) if n]
        left, done = left - counts, done + counts
    return rows


def permuted(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """Pseudorandom permutation of 0..size-1 by a Feistel network whose values
    outside the range are mapped on until they fall inside."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = np.random.default_rng(key).integers(0, 1 << 63, 4, np.uint64)
    values, outside = numbers.astype(np.uint64), np.ones(len(numbers), bool)
    while outside.any():
        left, right = values[outside] >> np.uint64(half), values[outside] & mask
        for k in keys:
            mixed = (right ^ k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(33)) & mask)
        values[outside] = (left << np.uint64(half)) | right
        outside = values >= size
    return values.astype(np.int64)


def _placed(sizes: DataFrame, shares: DataFrame, rows: int) -> DataFrame:
    """sizes with number, words and target of the source and the position
    `start` of the document's first word among the words of its source."""
    strip = F.pmod(F.xxhash64("doc_id", "size"), F.lit(max(1, -(-rows // STRIP_ROWS))))
    own = sizes.join(F.broadcast(shares), sizes.source.eqNullSafe(shares.share_source)).drop("share_source")
    own = own.withColumn("strip", strip)
    before = Window.partitionBy("number", "strip").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    strips = own.groupBy("number", "strip").agg(F.sum("size").alias("strip_words"))
    earlier = Window.partitionBy("number").orderBy("strip").rowsBetween(Window.unboundedPreceding, -1)
    strips = strips.select(
        "number", "strip", F.coalesce(F.sum("strip_words").over(earlier), F.lit(0)).alias("strip_start")
    )
    inside = own.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))
    return inside.join(strips, ["number", "strip"]).withColumn("start", F.col("start") + F.col("strip_start")).drop(
        "strip", "strip_start"
    )


def _draws(sizes: DataFrame, shares: list[SourceShare], mix: Mix) -> DataFrame:
    """(number, pass, block, take, shard): every block that the mix takes."""
    spark = sizes.sparkSession
    blocks = {s.number: -(-s.words // mix.block_words) for s in shares}
    totals = {s.number: s.draws(mix.block_words) for s in shares}
    block, seed = mix.block_words, mix.seed

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard, number, draw = (c.to_numpy() for c in batch.columns)
            passes, chosen = np.zeros_like(draw), np.zeros_like(draw)
            take = np.full_like(draw, block)
            for source in np.unique(number):
                n, (total, last) = blocks[source], totals[source]
                own = number == source
                passes[own], place = draw[own] // n, draw[own] % n
                for turn in np.unique(passes[own]):
                    now = np.flatnonzero(own)[passes[own] == turn]
                    places = draw[now] % n
                    full = places < n - 1
                    chosen[now] = n - 1
                    chosen[now[full]] = permuted(places[full], n - 1, hash((seed, int(source), int(turn))) & 0x7FFFFFFF)
                take[own & (draw == total - 1)] = last
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (shard, number, passes, chosen, take)], ["shard", "number", "pass", "block", "take"]
            )

    rows = shard_draws([totals[s.number][0] for s in shares], mix)
    # By number, as Spark would put the short rows into one partition.
    tasks = max(1, sum(total for total, _ in totals.values()) // DRAWS_PER_TASK)
    drawn = spark.createDataFrame(rows, "shard long, number long, first long, draws long")
    end = F.col("first") + F.col("draws") - 1
    return (
        drawn.select("shard", "number", end.alias("end"), F.explode(F.sequence("first", end, F.lit(DRAWS_PER_ROW))).alias("from"))
        .repartition(tasks, "shard", "from")
        .select("shard", "number", F.explode(F.sequence("from", F.least("end", F.col("from") + DRAWS_PER_ROW - 1))).alias("draw"))
        .mapInArrow(to_blocks, "shard long, number long, pass long, block long, take long")
    )


def mix_sources(docs: DataFrame, mix: Mix = Mix()) -> tuple[DataFrame, DataFrame]:
    """docs (doc_id, text, source, ...) -> (documents, pieces).

    documents has a row for each row of docs: doc_id, text_key (a hash of the
    text), source, size in words, source_size, target (words the mix owes its
    source) and (number, start), its place.  pieces lists what the mix takes:
    shard, pass, and for the document at (number, start) the first word taken
    and the number of words.  No word is in more than ceil(most) passes.  A
    null text has no words; a null source is a source of its own.
    """
    sizes = stored(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            "source",
            F.xxhash64("text").alias("text_key"),
            word_count(F.col("text")).alias("size"),
        ),
        "document-sizes",
    )
    totals = [(r["source"], r["words"]) for r in sizes.groupBy("source").agg(F.sum("size").alias("words")).collect()]
    shares = source_shares(totals, mix)
    table = docs.sparkSession.createDataFrame(
        [(s.source, s.number, s.words, s.target) for s in shares],
        "share_source string, number long, source_size long, target double",
    )
    documents = stored(_placed(sizes, table, sizes.count()), "placed-documents")
    size = mix.block_words
    first, last = F.floor(F.col("start") / size), F.floor((F.col("start") + F.col("size") - 1) / size)
    parts = documents.where("size > 0").select(
        "number", "start", "size", F.explode(F.sequence(first, last)).alias("block")
    )
    begin = F.greatest("start", F.col("block") * size)
    end = F.least(F.col("start") + F.col("size"), F.col("block") * size + F.col("take"))
    # Both sides grow with the corpus, though they compress to little; the hint
    # keeps Spark from broadcasting them.
    pieces = (
        parts.join(_draws(sizes, shares, mix).hint("merge"), ["number", "block"])
        .select("shard", "pass", "number", "start", (begin - F.col("start")).alias("word"), (end - begin).alias("words"))
        .where("words > 0")
    )
    return documents, pieces


def words_taken(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for each row of docs."""
    documents, pieces = mix_sources(docs, mix)
    taken = pieces.groupBy("number", "start").agg(F.sum("words").alias("taken"))
    # Documents without words share their place with the next one.
    found = documents.withColumn("place", F.when(F.col("size") > 0, F.col("start")))
    return found.join(taken.withColumnRenamed("start", "place").hint("merge"), ["number", "place"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def mixed_documents(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """The mix as documents: for every pass a row for each unbroken run of words
    it takes of a document, as it stands in the text.

    All columns of docs are kept; text is what was taken and n_chars, where
    there is one, its length.  Documents that the mix takes nothing of are
    left out.  Rows equal in doc_id, source and text have equal other columns
    in the result.
    """
    documents, pieces = mix_sources(docs, mix)
    runs = (
        pieces.groupBy("number", "start", "pass")
        .agg(F.sort_array(F.collect_list(F.struct("word", "words"))).alias("runs"))
        .join(documents.where("size > 0"), ["number", "start"])
        .groupBy("doc_id", "source", "text_key")
        .agg(F.collect_list("runs").alias("taken"))
    )
    keys = ["mix_doc_id", "mix_source", "mix_text_key"]
    whole = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col("doc_id").cast("long").alias(keys[0]),
        F.col("source").alias(keys[1]),
        F.xxhash64("text").alias(keys[2]),
    ).dropDuplicates(keys)
    runs = runs.toDF(*[f"{k}_taken" for k in keys], "taken")
    same = [whole[k].eqNullSafe(runs[f"{k}_taken"]) for k in keys]
    word = re.compile(WORD)

    def cut(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, taken in columns:
            cut_texts: list[list[str]] = []
            for some, runs in zip(in_parts(texts), in_parts(taken), strict=True):
                cut_texts += [
                    _taken_texts(t, [(r["word"], r["words"]) for r in own], word)
                    for t, own in zip(some.to_pylist(), runs.to_pylist(), strict=True)
                ]
            yield pa.array(cut_texts, pa.list_(pa.string()))

    joined = whole.join(runs, same).select("row", F.explode("taken").alias("runs"))
    texts = F.arrow_udf(cut, "array<string>")(F.col("row.text"), F.col("runs"))
    joined = joined.withColumn("mixed_texts", texts).select("row", F.explode("mixed_texts").alias("mixed_text"))
    values = {"text": F.col("mixed_text"), "n_chars": F.length("mixed_text").cast("long")}
    return joined.select(*[values.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def _taken_texts(text: str, runs: list[tuple[int, int]], word) -> list[str]:
    """Words `first` to `first + count` of the text for each run; runs that
    follow each other stay joined as in the text, others are texts of their own."""
    spans = [m.span() for m in word.finditer(text)]
    parts, at = [], 0
    while at < len(runs):
        first, end = runs[at][0], sum(runs[at])
        while at + 1 < len(runs) and runs[at + 1][0] == end:
            at += 1
            end = sum(runs[at])
        parts.append(text[spans[first][0] : spans[end - 1][1]])
        at += 1
    return parts
