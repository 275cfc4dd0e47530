"""From raw documents to token ids for language-model training.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written
as Parquet and read again as the next stage's documents, so a stopped run can
go on after the last finished stage.  All stages but the last return the
columns of documents.

Texts can be long, so the stages lower the number of rows that the session sends to
a Python worker at a time (see batches.send_few_rows).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatlens.llm import byte_bpe, mixing, near_duplicates, personal_data, quality_model
from seatlens.llm.batches import send_few_rows
from seatlens.llm.queries import tokenizer_path
from seatlens.session import stored
from seatlens.sources.tables import read_table


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        send_few_rows(spark)
        return stage(spark, docs, folder)

    return run_stage


@in_small_batches
def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that a classifier fitted on `labels` rejects.

    Null and empty texts are scored like any other; repeated rows share their fate.
    Without labels every document stays."""
    model = quality_model.fit_quality_model(docs, read_table(spark, folder, "labels"))
    return docs.where(quality_model.quality_score(F.col("text"), model) >= 0.5)


@in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares most of its passages, and one row
    of a repeated document.  Null and blank texts stay, repeated or not."""
    return near_duplicates.one_of_each_group(docs, near_duplicates.Similarity(words=5, percent=80))


@in_small_batches
def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace addresses, cards and phone numbers in the texts by their kind.  Null
    texts stay null, and every row stays."""
    return personal_data.mask_personal_data(docs, personal_data.fit_field(docs))


@in_small_batches
def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out the sources until they meet their target weights.

    Each unbroken run of words that the mix takes is a row under its document's id;
    null and blank texts have no words to take and go."""
    return mixing.mixed_documents(docs, mixing.Mix(block_words=1024))


@in_small_batches
def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each text; a null text has none."""
    return byte_bpe.encode_documents(docs, tokenizer_path("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in sf_dir."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
