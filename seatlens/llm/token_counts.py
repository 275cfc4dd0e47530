"""Token counts without shuffling words: a two-tier lookup in each task.

Texts are split into the tokenizer's pre-tokens.  A table of the most frequent
ones with their numbers of tokens is broadcast; the rest is encoded once per
worker and kept in a cache.  Both tiers only save time: the tokenizer decides
every length.  The table comes from a bounded sample of texts.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seatlens.llm.batches import small
from seatlens.llm.sampling import hash_sample

SAMPLE_TEXTS = 2000
FREQUENT_PRE_TOKENS = 50_000
CACHE_ENTRIES = 200_000

# How byte-level tokenizers split texts before merging bytes.
PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_BEYOND_LATIN = regex.compile(r"[\u0530-\U0010ffff]")


def _recent(text: str) -> bool:
    """Whether the text has characters that Unicode tables may disagree on."""
    return bool(_BEYOND_LATIN.search(text)) and any(unicodedata.category(c) == "Cn" for c in set(text))


class PreTokenLengths(dict):
    """Pre-token -> number of tokens, encoding and keeping what is missing."""

    def __init__(self, tokenizer: Tokenizer, frequent: dict[str, int]) -> None:
        super().__init__(frequent)
        self._tokenizer, self._frequent = tokenizer, frequent
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self._special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None

    def __missing__(self, piece: str) -> int:
        if len(self) >= len(self._frequent) + CACHE_ENTRIES:
            self.clear()
            self.update(self._frequent)
        length = self[piece] = self.encoded(piece)
        return length

    def encoded(self, text: str) -> int:
        return len(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def count(self, text: str) -> int:
        if _recent(text) or (self._special and self._special.search(text)):
            return self.encoded(text)
        return sum(map(self.__getitem__, PRE_TOKENS.findall(text)))


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    return Tokenizer.from_str(definition)


def frequent_lengths(docs: DataFrame, tokenizer: Tokenizer, texts: int = SAMPLE_TEXTS) -> dict[str, int]:
    """The most frequent pre-tokens of about `texts` texts with their lengths."""
    counts: Counter[str] = Counter()
    for row in hash_sample(docs, "doc_id", texts).select("text").where("text is not null").limit(2 * texts).collect():
        counts.update(PRE_TOKENS.findall(row["text"]))
    lengths = PreTokenLengths(tokenizer, {})
    return {p: lengths.encoded(p) for p, _ in counts.most_common(FREQUENT_PRE_TOKENS) if len(p) <= 40}


def token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """docs (doc_id, text, ...) -> (doc_id, n_bytes, n_tokens) for a byte-level
    tokenizer definition (.json), exactly as the tokenizers library counts
    them.  Special tokens written in a text count as it treats them; none are
    added.  Null texts count 0; other columns are ignored."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "text",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
    )
    tokenizer = Tokenizer.from_str(definition)
    shared = docs.sparkSession.sparkContext.broadcast((definition, frequent_lengths(docs, tokenizer)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_of, frequent = shared.value
        lengths = PreTokenLengths(_tokenizer(text_of), frequent)
        for batch in small(batches):
            counts = [lengths.count(t.as_py() or "") for t in batch.column(1)]
            columns = [batch.column(0), batch.column(2), pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens"])

    return docs.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
