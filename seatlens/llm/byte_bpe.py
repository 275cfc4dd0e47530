"""Byte-level BPE encoding and decoding with a local rank file.

Texts are encoded by the tiktoken library.  Long ones are first split where a
match of its split pattern must begin, so that the pieces encode to the same
ids as the whole while no single call has to hold a very long text.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatlens.llm.batches import small

# How the vocabulary's texts are split before bytes are merged.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONG_TEXT = 50_000

_LONG_BLANK = regex.compile(rf"\s{{{LONG_TEXT},}}+")
# A blank between two characters that are not white space begins a match,
# whatever stands around it.
_BOUNDARY = regex.compile(r"(?<=\S) (?=\S)")


def read_ranks(lines: Iterable[bytes]) -> dict[bytes, int]:
    """Token bytes and their ranks; each line holds the bytes in base64, a
    blank and the rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


@lru_cache(maxsize=2)
def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content, built once per worker."""
    table = read_ranks(ranks.splitlines())
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def _shared_ranks(df: DataFrame, rank_file: str) -> Broadcast:
    with open(rank_file, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def safe_pieces(text: str, size: int = LONG_TEXT) -> Iterator[str]:
    """The text in pieces of about `size` characters that encode as the whole."""
    start = 0
    while len(text) - start > size:
        boundary = _BOUNDARY.search(text, start + size)
        if not boundary:
            break
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def encode(text: str, encoding: tiktoken.Encoding) -> np.ndarray:
    """The ids of a whole text.

    A very long run of white space is one match of the split pattern, without its
    last character if other text follows.  The library's search for matches fails on
    such runs, so they are given to it as the match they are."""
    ids, start = [], 0
    for run in _LONG_BLANK.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += [encoding.encode_ordinary(piece) for piece in safe_pieces(text[start : run.start()])]
        ids.append(encoding._encode_single_piece(text[run.start() : end]))
        start = end
    ids += [encoding.encode_ordinary(piece) for piece in safe_pieces(text[start:])]
    return np.concatenate([np.array(i, np.int32) for i in ids])


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """docs (doc_id, text, ...) -> (doc_id, token_ids), a row for each row.
    A null text is empty and has no ids; other columns are ignored."""

    ranks = _shared_ranks(docs, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks.value)
        for batch in small(batches):
            ids = pa.array([encode(t.as_py() or "", encoding) for t in batch.column(1)], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "token_ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, token_ids array<int>"
    )


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """encoded (doc_id, token_ids, ...) -> (doc_id, token_ids, decoded): the
    raw bytes of the ids, which need not end on a character."""
    ranks = _shared_ranks(encoded, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks.value)
        for batch in small(batches):
            decoded = pa.array([encoding.decode_bytes(ids or []) for ids in batch.column(1).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], ["doc_id", "token_ids", "decoded"])

    return encoded.select("doc_id", "token_ids").mapInArrow(run, "doc_id long, token_ids array<int>, decoded binary")
