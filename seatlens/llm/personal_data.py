"""Personal data in texts: fixed patterns, completed by a skip-chain
conditional random field.

The patterns find e-mail and IP addresses, payment cards and phone numbers.
They miss values that run into each other: two card numbers separated by a
space read as one number of 32 digits.  The field labels such words one by one.

Its nodes are the words of a document that hold a digit or an '@'; all other
words cannot belong to these kinds and are observed as outside.  Neighbouring
nodes share a chain potential.  Distant words with the same characters or
digits share a skip potential, so that a value found in one place is found
wherever it is repeated.  Loopy belief propagation over each document gives the
label probabilities.  Weights are fitted piecewise (node, chain and skip
potentials apart) to what the patterns mark in a bounded sample of texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatlens.llm.batches import in_parts, small
from seatlens.llm.sampling import hash_sample

KINDS = ("email", "ip", "card", "phone")
OUTSIDE = len(KINDS)
LABELS = len(KINDS) + 1

# Texts with a digit or an '@' that the field is fitted on, about.
TRAINING_TEXTS = 4000
# Probability from which the field adds a span that the patterns missed.
LEAST_PROBABILITY = 0.8
# Messages have settled when none changes by more.
SETTLED = 1e-3

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Each match starts where its run of digits starts, so long runs are read once.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?<![0-9][0-9])(?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_CLUE = re.compile(r"[0-9@]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_CORE = re.compile(r"[A-Za-z0-9+(](?:.*[A-Za-z0-9)])?", re.DOTALL)
_NOT_DIGIT = re.compile(r"[^0-9]+")
_LOCAL_CHARS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            done = found.end()
            yield 0, start, done
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) in code points, by kind and start: the leftmost
    non-overlapping matches of each kind that pass its check."""
    if not _CLUE.search(text):
        return []
    spans = list(_emails(text))
    spans += [
        (1, m.start(), m.end())
        for m in _IP.finditer(text)
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))
    ]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = _NOT_DIGIT.sub("", m[0])
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((2, m.start(), m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            spans.append((3, m.start(), m.end()))
    return spans


@dataclass
class Nodes:
    """Words that may be personal data, of one or more texts."""

    spans: list[tuple[int, int, int]]  # text number, start, end
    features: np.ndarray
    observed: np.ndarray  # label the patterns gave, or OUTSIDE
    chain: np.ndarray  # pairs of neighbouring nodes
    skip: np.ndarray  # pairs of repeated words, each with its next occurrence


def _features(core: str, digits: str) -> list[float]:
    n, letters = len(digits), any(c.isalpha() for c in core)
    parts = core.split(".")
    octets = len(parts) == 4 and all(p.isdigit() and len(p) <= 3 and int(p) <= 255 for p in parts)
    return [
        1.0,
        "@" in core,
        "@" in core and "." in core[core.find("@") :],
        octets,
        core[0] == "+",
        core[0] == "(" and core[-1] == ")",
        "-" in core and not letters,
        letters,
        n <= 2,
        n == 3,
        4 <= n <= 8,
        9 <= n <= 12,
        13 <= n <= 19,
        n > 19,
        13 <= n <= 19 and not letters and passes_luhn(digits),
        13 <= n <= 19 and core[0] in "3456",
    ]


FEATURES = len(_features("0", "0"))


def find_nodes(texts: list[str], known: list[list[Span]]) -> Nodes:
    spans, features, observed, chain, skip = [], [], [], [], []
    for number, text in enumerate(texts):
        if not _CLUE.search(text):
            continue
        marked, latest, previous_end = sorted((s, e, k) for k, s, e in known[number]), {}, -2
        place = 0
        for word in _WORD.finditer(text):
            if not _CLUE.search(word[0]) or not (core := _CORE.search(word[0])):
                continue
            start, end = word.start() + core.start(), word.start() + core.end()
            digits = _NOT_DIGIT.sub("", core[0]) if core[0].isascii() else ""
            node = len(spans)
            while place < len(marked) and marked[place][1] <= start:
                place += 1
            label = marked[place][2] if place < len(marked) and marked[place][0] < end else OUTSIDE
            spans.append((number, start, end))
            features.append(_features(core[0], digits))
            observed.append(label)
            if word.start() == previous_end + 1:
                chain.append((node - 1, node))
            previous_end = word.end()
            key = digits if len(digits) >= 7 else core[0].lower()
            if key in latest:
                skip.append((latest[key], node))
            latest[key] = node
    pairs = [np.array(p, np.int64).reshape(-1, 2) for p in (chain, skip)]
    return Nodes(spans, np.array(features, float).reshape(-1, FEATURES), np.array(observed, np.int64), *pairs)


@dataclass(frozen=True)
class FieldWeights:
    node: np.ndarray  # feature x label
    chain: np.ndarray  # label x label
    skip: np.ndarray


def _pair_potential(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Log of how much more often two labels meet than by chance, smoothed."""
    counts = np.ones((LABELS, LABELS)) + 4 * np.eye(LABELS)
    np.add.at(counts, (left, right), 1)
    joint = counts / counts.sum()
    return np.clip(np.log(joint / np.outer(joint.sum(1), joint.sum(0))), -3, 3)


def fit_weights(texts: list[str], steps: int = 400) -> FieldWeights:
    """Piecewise training on what the patterns mark.  Without any candidate
    word every label keeps the same weight except outside, which wins."""
    nodes = find_nodes(texts, [pattern_spans(t) for t in texts])
    x, y = nodes.features, np.eye(LABELS)[nodes.observed]
    weights = np.zeros((FEATURES, LABELS))
    if not len(x):
        weights[0, OUTSIDE] = 5
    for _ in range(steps if len(x) else 0):
        scores = x @ weights
        p = np.exp(scores - scores.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        weights += 2.0 * (x.T @ (y - p) / len(x) - 1e-5 * weights)
    o = nodes.observed
    return FieldWeights(
        weights,
        _pair_potential(o[nodes.chain[:, 0]], o[nodes.chain[:, 1]]),
        _pair_potential(o[nodes.skip[:, 0]], o[nodes.skip[:, 1]]),
    )


def label_probabilities(nodes: Nodes, weights: FieldWeights) -> np.ndarray:
    """Damped sum-product over all documents at once; documents share no edge."""
    scores = nodes.features @ weights.node
    marked = nodes.observed != OUTSIDE
    scores[marked, nodes.observed[marked]] += 20
    return settled_beliefs(scores, nodes.chain, nodes.skip, weights)


def settled_beliefs(scores: np.ndarray, chain: np.ndarray, skip: np.ndarray, weights: FieldWeights) -> np.ndarray:
    """Label probabilities of nodes with these scores and links, once the messages
    along the links have settled."""
    source = np.concatenate([chain[:, 0], chain[:, 1], skip[:, 0], skip[:, 1]])
    target = np.concatenate([chain[:, 1], chain[:, 0], skip[:, 1], skip[:, 0]])
    c, s = len(chain), len(skip)
    back = np.concatenate([np.arange(c) + c, np.arange(c), 2 * c + s + np.arange(s), 2 * c + np.arange(s)])
    potential = np.concatenate(
        [np.broadcast_to(w, (n, LABELS, LABELS)) for w, n in
         ((weights.chain, c), (weights.chain.T, c), (weights.skip, s), (weights.skip.T, s))]
    )
    messages = np.zeros((len(source), LABELS))
    belief = scores
    # A message crosses the graph in as many sweeps as it has nodes, and damping
    # halves its change; graphs whose messages circle for ever end there too.
    for _ in range(2 * len(scores) + 50 if len(source) else 0):
        sent = (belief[source] - messages[back])[:, :, None] + potential
        new = np.logaddexp.reduce(sent, axis=1)
        new -= new.max(1, keepdims=True)
        settled = np.abs(new - messages).max() < SETTLED
        messages = (messages + new) / 2
        belief = scores.copy()
        np.add.at(belief, target, messages)
        if settled:
            break
    p = np.exp(belief - belief.max(1, keepdims=True))
    return p / p.sum(1, keepdims=True)


def _joins(text: str, span: list[int], kind: int, start: int, end: int) -> bool:
    """Whether a word continues the span before it: groups of a phone or card."""
    if kind not in (2, 3) or span[0] != kind or start - span[2] > 2 or text[start] == "+":
        return False
    digits = len(_NOT_DIGIT.sub("", text[span[1] : end]))
    return digits <= (19 if kind == 2 else 15) and len(_NOT_DIGIT.sub("", text[span[1] : span[2]])) < 13


def find_spans(texts: list[str], weights: FieldWeights) -> list[tuple[list[Span], list[Span]]]:
    """For each text what the patterns find and what the field adds."""
    known = [pattern_spans(t) for t in texts]
    nodes = find_nodes(texts, known)
    added: list[list[list[int]]] = [[] for _ in texts]
    if nodes.spans:
        p = label_probabilities(nodes, weights)
        best = p.argmax(1)
        sure = (best != OUTSIDE) & (nodes.observed == OUTSIDE) & (p.max(1) >= LEAST_PROBABILITY)
        for node in np.flatnonzero(sure):
            number, start, end = nodes.spans[node]
            kind, spans = int(best[node]), added[number]
            if spans and _joins(texts[number], spans[-1], kind, start, end):
                spans[-1][2] = end
            else:
                spans.append([kind, start, end])
    return [(k, sorted(map(tuple, a))) for k, a in zip(known, added, strict=True)]


def fit_field(docs: DataFrame, texts: int = TRAINING_TEXTS) -> FieldWeights:
    """Fit the field on about `texts` texts that hold a digit or an '@'."""
    with_clues = docs.select("doc_id", "text").where(F.col("text").rlike("[0-9@]"))
    sample = hash_sample(with_clues, "doc_id", texts).select("text").limit(2 * texts)
    return fit_weights([r["text"] for r in sample.collect()])


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
_SPANS_SQL = "array<struct<kind:string,start:int,end:int>>"


def personal_data(docs: DataFrame, weights: FieldWeights) -> DataFrame:
    """docs (doc_id, text, ...) -> (doc_id, found, added): the spans of the
    patterns and those the field adds, by kind and start.  Null texts are
    empty and hold none; other columns are ignored."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            result = find_spans([t or "" for t in batch.column(1).to_pylist()], weights)
            named = [
                pa.array([[{"kind": KINDS[k], "start": s, "end": e} for k, s, e in row[which]] for row in result], _SPANS)
                for which in (0, 1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), *named], ["doc_id", "found", "added"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(scan, f"doc_id long, found {_SPANS_SQL}, added {_SPANS_SQL}")


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind, such as [EMAIL]."""
    parts, done = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e in spans):
        if end > done:
            if start >= done:
                parts += [text[done:start], f"[{KINDS[kind].upper()}]"]
            done = end
    return "".join([*parts, text[done:]])


def mask_personal_data(docs: DataFrame, weights: FieldWeights) -> DataFrame:
    """docs with the personal data of every text replaced by its kind; a null
    text stays null and all other columns stay as they are."""

    def mask(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            done: list[str | None] = []
            for part in in_parts(column):
                values = part.to_pylist()
                spans = find_spans([v or "" for v in values], weights)
                done += [v if v is None else masked(v, f + a) for v, (f, a) in zip(values, spans, strict=True)]
            yield pa.array(done, pa.string())

    return docs.withColumn("text", F.arrow_udf(mask, "string")("text"))
