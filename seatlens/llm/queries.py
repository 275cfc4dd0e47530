"""Corpus queries over a folder of Parquet tables.

Each takes (spark, folder), applies one operator of this package to the whole
of its table and returns its result with digests of texts and spans in place
of the long values, so that results are easy to store and compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatlens.llm import (
    byte_bpe,
    mixing,
    near_duplicates,
    personal_data,
    phrases,
    prefix_trie,
    quality_model,
    quality_rules,
    token_counts,
    toxicity,
    url_rules,
    vector_duplicates,
    warc,
)
from seatlens.session import run_folder, stored
from seatlens.sources.tables import read_table

URL_RULES: tuple[url_rules.Rule, ...] = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
TOKEN_LIMIT = 512
BLOCK_CONVERSATIONS = 20


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of what the patterns find in each document, a digest of these
    spans, and all spans with those that the random field adds."""
    docs = read_table(spark, folder, "documents")
    found = personal_data.personal_data(docs, personal_data.fit_field(docs))
    counts = [F.size(_of_kind(F.col("found"), k)).cast("long").alias(f"n_{k}") for k in personal_data.KINDS]
    every = F.concat(*[F.array_sort(_of_kind(F.concat("found", "added"), k)) for k in personal_data.KINDS])
    return found.select(
        "doc_id", *counts, F.sha2(_span_list(F.col("found")), 256).alias("base_sha256"), _span_list(every).alias("spans")
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context window."""
    docs = read_table(spark, folder, "documents")
    counts = token_counts.token_counts(docs, tokenizer_path("byte_bpe_50k.json"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links of each embedding to others of a cosine of 0.95 or more, and the
    group these links form."""
    found = vector_duplicates.near_duplicate_vectors(read_table(spark, folder, "embeddings"), cosine=0.95)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The rule that decides on each page's url, and the verdict."""
    pages = read_table(spark, folder, "pages")
    return url_rules.judge_urls(pages, url_rules.rules_from(pages, URL_RULES))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    return mixing.words_taken(read_table(spark, folder, "documents"))


def rule_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition, symbols and distance from the language for each document,
    and whether the quality rules keep it."""
    return quality_rules.judge_quality(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and read the records back."""
    archives = run_folder(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), archives)

    def page(record: str) -> Column:
        return F.regexp_extract(record, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")

    return warc.read_archives(spark, archives).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def scored_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document by a model fitted on labelled ones."""
    docs = read_table(spark, folder, "documents")
    model = quality_model.fit_quality_model(docs, read_table(spark, folder, "labels"))
    scored = docs.select(
        "doc_id",
        quality_model.held_out(F.col("doc_id")).alias("held_out"),
        quality_model.quality_score(F.col("text"), model).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles."""
    rule = near_duplicates.Similarity(words=3, percent=85)
    found = near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"), rule)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_documents(read_table(spark, folder, "documents"), ranks)
    return byte_bpe.decode_documents(encoded, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def scored_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document by a model fitted on weak labels."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.fit_toxicity_model(docs, read_table(spark, folder, "labels"))
    scored = docs.select(
        "doc_id",
        toxicity.held_out(F.col("doc_id")).alias("held_out"),
        toxicity.toxicity_score(F.col("text"), model).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def conversation_beginnings(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of conversations that partly begin alike: each begins with up to
    three turns of the first conversation of its block of 20, in place of its own."""
    own = stored(prefix_trie.conversation_turns(read_table(spark, folder, "conversations")), "turns")
    block = F.col("conv_id") - F.pmod("conv_id", F.lit(BLOCK_CONVERSATIONS))
    heads = own.where(F.col("conv_id") == block).select(F.col("conv_id").alias("block"), F.slice("turns", 1, 3).alias("head"))
    taken = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % 4).cast("int")
    rest = F.slice("turns", taken + 1, F.size("turns") + 1)
    begun = F.coalesce(F.slice("head", F.lit(1), taken), F.array())
    rebuilt = own.withColumn("block", block).join(heads, "block", "left")
    return prefix_trie.prefix_trie(rebuilt.select("conv_id", F.concat(begun, rest).alias("turns")))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.mine_phrases(read_table(spark, folder, "documents"))
