"""Toxicity scores by weak supervision.

Many voters look at a text: each knows one cue, a whole word (lexicon) or a word
beginning (pattern), and votes when the text holds it, or holds it often.  The
cues are found in labelled texts.  A generative label model estimates how accurate
the voters are and how much they repeat each other, and gives texts without a
label the chance that they are toxic.  A linear classifier learns these chances from how often the cues occur,
and scores every whole text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatlens.llm.batches import in_parts, small
from seatlens.llm.sampling import hash_sample
from seatlens.session import stored

# Texts that the cues are looked for in, and that the models are fitted on, at
# most about.
TRAINING_TEXTS = 20_000
CUES = 256
BEGINNINGS = range(3, 9)
# A cue is so many times likelier in toxic texts, and in so many of them that,
# among millions of word beginnings, chance does not explain it: the number of
# toxic texts with it times the logarithm of its lift.
LEAST_LIFT = 5
LEAST_GAIN = 30
# Cues in a worker's table before its counts are passed on.
TABLE_CUES = 1_000_000
PASSAGE_WORDS = 5
WORD_CACHE = 200_000
LABEL_ROUNDS = 30
CLASSIFIER_STEPS = 25
RIDGE = 1.0

_WORD = re.compile(r"[^\W_]+")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def cues_of(word: str) -> list[str]:
    """The word itself, marked by a final blank, and its beginnings."""
    return [f"{word} ", *(word[:k] for k in BEGINNINGS if len(word) >= k)]


def held_out(doc_id: Column) -> Column:
    """Documents kept from every fit, to measure it: a fifth, by their id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _passage_key(words: list[str]) -> int:
    """The lowest hash of the text's passages, which near copies mostly share."""
    width = max(1, len(words) - PASSAGE_WORDS + 1)
    return min(xxhash.xxh3_64_intdigest(" ".join(words[k : k + PASSAGE_WORDS])) for k in range(width)) >> 1


def _without_copies(texts: DataFrame) -> DataFrame:
    """Of (near) copies among the rows (toxic, text) mostly one, so that the
    words of a text copied a thousand times do not pass for cues."""

    def keys(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([_passage_key(words_of(t.as_py())) for t in column], pa.int64())

    return texts.withColumn("passage", F.arrow_udf(keys, "long")("text")).dropDuplicates(["passage"]).drop("passage")


def find_cues(texts: DataFrame) -> list[str]:
    """The cues that tell the toxic texts among the rows (toxic, text) best."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: tuple[Counter, Counter] = (Counter(), Counter())

        def counted() -> pa.RecordBatch:
            cues = list(found[0].keys() | found[1].keys())
            columns = [pa.array([f[c] for c in cues], pa.int64()) for f in found]
            for f in found:
                f.clear()
            return pa.RecordBatch.from_arrays([pa.array(cues, pa.string()), *columns], ["cue", "clean", "toxic"])

        for batch in small(batches):
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found[toxic].update({c for w in set(words_of(text.as_py())) for c in cues_of(w)})
                if len(found[0]) + len(found[1]) > TABLE_CUES:
                    yield counted()
        yield counted()

    totals = dict(texts.groupBy("toxic").count().collect())
    clean, toxic = (totals.get(k, 0) + 1 for k in (0, 1))
    lift = (F.col("toxic") + 0.5) / toxic / ((F.col("clean") + 0.5) / clean)
    scored = (
        texts.select("toxic", "text")
        .mapInArrow(count, "cue string, clean long, toxic long")
        .groupBy("cue")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(lift >= LEAST_LIFT)
        .select("cue", "toxic", (F.col("toxic") * F.log(lift)).alias("gain"))
        .where(F.col("gain") >= LEAST_GAIN)
        .orderBy(F.desc("gain"), "cue")
        .limit(40 * CUES)
        .collect()
    )
    chosen: dict[str, int] = {}
    for cue, texts_with, _ in scored:
        # A longer form is in the texts of a chosen cue; a shorter one in the
        # same texts adds nothing either.
        if not any(cue.startswith(c) or c.startswith(cue) and n > 0.9 * texts_with for c, n in chosen.items()):
            chosen[cue] = texts_with
        if len(chosen) == CUES:
            break
    return list(chosen)


class CueCounter:
    """Counts of each cue, and the number of words, for whole texts."""

    def __init__(self, cues: list[str]) -> None:
        self.places = {c: k for k, c in enumerate(cues)}
        self.known: dict[str, list[int]] = {}

    def _cues(self, word: str) -> list[int]:
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= WORD_CACHE:
                self.known.clear()
            found = self.known[word] = [self.places[c] for c in cues_of(word) if c in self.places]
        return found

    def counts(self, text: str | None) -> np.ndarray:
        row = np.zeros(len(self.places) + 1, np.int32)
        words = words_of(text)
        for word in words:
            for place in self._cues(word):
                row[place] += 1
        row[-1] = len(words)
        return row


def votes(counts: np.ndarray) -> np.ndarray:
    """Two voters for each cue: it occurs, and it is one of 200 words or more."""
    cues, words = counts[:, :-1], counts[:, -1:]
    return np.hstack([cues > 0, (cues > 0) & (200 * cues >= words)]).astype(float)


def label_chances(votes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Chance of each text to be toxic by a generative model of the votes.

    `known` holds 0, 1 or NaN for texts without a label.  The voters' accuracies
    and correlations are first taken from the labelled texts and then, by
    expectation and maximisation, from all texts; labelled ones keep their label.
    A vote that repeats others of the same text counts for less, by the sum of its
    correlations with them within a class."""
    labelled = ~np.isnan(known)
    share = (np.nansum(known) + 1) / (labelled.sum() + 2)
    chance, counted = np.where(labelled, known, share), labelled.astype(float)
    if not votes.size:
        return chance
    for _ in range(LABEL_ROUNDS):
        rates, spread = [], np.zeros((votes.shape[1],) * 2)
        for weight in (chance * counted, (1 - chance) * counted):
            rates.append((weight @ votes + 0.05) / (weight.sum() + 1))
            apart = votes - rates[-1]
            spread += (apart * weight[:, None]).T @ apart
        scale = np.sqrt(np.diag(spread)) + 1e-9
        alike = np.clip(spread / np.outer(scale, scale), 0, 1)
        np.fill_diagonal(alike, 1)
        evidence = (votes / np.maximum(votes @ alike, 1)) @ np.log(rates[0] / rates[1])
        logit = np.clip(np.log(share / (1 - share)) + evidence, -30, 30)
        before, chance = chance, np.where(labelled, known, 1 / (1 + np.exp(-logit)))
        counted = np.ones(len(votes))
        if np.abs(chance - before).max() < 1e-3:
            break
    return chance


def features(counts: np.ndarray) -> np.ndarray:
    """How often each cue and all cues together occur, by themselves and among
    the words, on a log scale."""
    cues, words = counts[:, :-1], counts[:, -1:]
    every = np.hstack([cues, cues.sum(1, keepdims=True)])
    return np.hstack([np.log1p(every), np.log1p(1000 * every / (words + 20)), np.ones((len(counts), 1))])


@dataclass(frozen=True)
class ToxicityModel:
    cues: list[str]
    weights: np.ndarray

    @classmethod
    def fitted(cls, cues: list[str], counts: np.ndarray, chances: np.ndarray) -> ToxicityModel:
        """Logistic regression on the chances, by Newton's steps."""
        rows = features(counts)
        ridge = np.full(rows.shape[1], RIDGE)
        ridge[-1] = 1e-6
        weights = np.zeros(rows.shape[1])
        for _ in range(CLASSIFIER_STEPS):
            p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
            slope = rows.T @ (p - chances) + ridge * weights
            bend = (rows * (p * (1 - p) + 1e-6)[:, None]).T @ rows + np.diag(ridge)
            step = np.linalg.solve(bend, slope)
            weights = weights - step
            if np.abs(step).max() < 1e-6:
                break
        return cls(cues, weights)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features(counts) @ self.weights, -500, 500)))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS) -> ToxicityModel:
    """Fit on about `texts` labelled documents and as many of all documents,
    taken without their labels; the held-out fifth takes no part.

    labels (doc_id, toxic) with other values than 0 and 1 are left out.  Without
    any cue every text scores the share of toxic labels, or 0.5 without labels."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    known = labels.select(doc_id, F.col("toxic").cast("int").alias("toxic"))
    known = known.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    sample = hash_sample(known, "doc_id", texts).limit(2 * texts)
    ours = docs.select(doc_id, "text").where(~held_out(F.col("doc_id")))
    labelled = stored(_without_copies(ours.join(F.broadcast(sample), "doc_id").select("toxic", "text")), "labelled-texts")
    cues = find_cues(labelled)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = CueCounter(cues)
        for batch in small(batches):
            rows = pa.array([counter.counts(t.as_py()) for t in batch.column(1)], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), rows], ["toxic", "row"])

    others = hash_sample(ours, "doc_id", texts).limit(2 * texts).select(F.lit(None).cast("int").alias("toxic"), "text")
    rows = labelled.unionByName(others).mapInArrow(count, "toxic int, row array<int>").collect()
    counts = np.array([r["row"] for r in rows], np.int32).reshape(-1, len(cues) + 1)
    labels_known = np.array([r["toxic"] for r in rows], float)
    return ToxicityModel.fitted(cues, counts, label_chances(votes(counts), labels_known))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score of each whole text from 0 to 1: the chance that it is toxic.  A null
    or empty text has no cue and scores low."""

    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = CueCounter(model.cues)
        for column in columns:
            parts = [model.scores(np.array([counter.counts(t.as_py()) for t in part])) for part in in_parts(column)]
            yield pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return F.arrow_udf(score, "double")(text)
