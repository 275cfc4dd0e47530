"""Quality rules on whole texts, with DataFrame functions only.

Counts of repeated passages, repeated lines and symbols come first.  Then each
text is held against the language it is said to be in: the shares of its
character classes and of common words and all others against those of all texts
of that language, by Jensen-Shannon distance.  Shares of short texts vary by
chance: their characters are not judged, and their words may be farther off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatlens.llm.text import SPACES
from seatlens.session import stored

LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
PASSAGE_WORDS = 5
# Languages whose references every task can hold, at most.
MAX_BROADCAST_LANGUAGES = 10_000

# The characters of texts shorter than this are not compared with their language.
GUARD_CHARACTERS = 200
# Jensen-Shannon distances (0 to 1) from which a text fails.
MOST_CHARACTER_DISTANCE = 0.25
MOST_WORD_DISTANCE = 0.24
# Over the square root of a text's words: the word distance that chance explains.
WORD_DISTANCE_BY_CHANCE = 2.7

# Common function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in is that for it was on are with be this "
    "der die das und den von zu mit sich auf ist im dem nicht ein "
    "de la le les des et un une est que dans qui par pour au "
    "el en y los se las por con su para no como del lo al"
).split()

# Character classes, each counted among what the earlier ones leave.
CHARACTER_CLASSES = {
    "lower": "[a-z]+",
    "space": f"[{SPACES}]+",
    "letter": r"[\p{Ll}\p{Lo}\p{Lt}\p{Lm}]+",
    "upper": r"\p{Lu}+",
    "digit": r"\p{N}+",
    "stop": r"[.,;:?'\"()-]+",
}


def _without(text: Column, pattern: str) -> Column:
    return F.regexp_replace(text, pattern, "")


def _passages(words: Column) -> Column:
    """64-bit hashes of every passage of PASSAGE_WORDS words, in order."""
    count = F.size(words)
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def shifted(values: Column, by: int, length: Column) -> Column:
        return F.slice(values, F.lit(1 + by), F.greatest(length, F.lit(0)))

    def joined(left: Column, right: Column, by: int, length: Column) -> Column:
        return F.zip_with(shifted(left, 0, length), shifted(right, by, length), lambda a, b: F.xxhash64(a, b))

    two = joined(hashes, hashes, 1, count - 1)
    four = joined(two, two, 2, count - 3)
    return joined(four, hashes, 4, count - 4)


def _covered(passages: Column) -> Column:
    """How many words lie in passages whose hash occurs again."""
    placed = F.sort_array(F.transform(passages, lambda h, at: F.struct(h.alias("hash"), at.alias("at"))))
    n = F.size(passages)
    repeated = F.flatten(
        F.zip_with(
            F.slice(placed, F.lit(1), n - 1),
            F.slice(placed, F.lit(2), n - 1),
            lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])).otherwise(F.array().cast("array<int>")),
        )
    )
    at = F.sort_array(F.array_distinct(repeated))
    gaps = F.zip_with(
        F.slice(at, F.lit(1), F.size(at) - 1),
        F.slice(at, F.lit(2), F.size(at) - 1),
        lambda a, b: F.least(b - a, F.lit(PASSAGE_WORDS)),
    )
    return F.aggregate(gaps, F.lit(PASSAGE_WORDS), lambda total, gap: total + gap)


def text_measures(docs: DataFrame) -> DataFrame:
    """docs (doc_id, text, lang, ...) -> counts for each row, with histograms
    `characters` and `common` (arrays of long, what is in no class or list last).  Null texts are empty."""
    text = F.coalesce("text", F.lit(""))
    base = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", text.alias("text"))
    blank = F.array_remove(F.split(_spaces_to_blanks(F.col("text")), " "), "")
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.translate(line, " \t\x0b\x0c\r", "")) > 0)
    measured = base.select("*", blank.alias("words"), lines.alias("lines"))
    measured = measured.select("*", _passages(F.col("words")).alias("passages"))
    rest, counts = F.col("text"), []
    for name, pattern in CHARACTER_CLASSES.items():
        measured = measured.withColumn(f"after_{name}", _without(rest, pattern))
        counts.append(F.length(rest) - F.length(f"after_{name}"))
        rest = F.col(f"after_{name}")
    hits = F.transform(F.filter("words", lambda w: w.isin(COMMON_WORDS)), lambda w: F.xxhash64(w))
    measured = measured.withColumn("hits", hits)
    common = [F.size("hits") - F.size(F.array_remove("hits", F.xxhash64(F.lit(w)))) for w in COMMON_WORDS]
    symbols = F.length(rest) - F.length(_without(rest, "[#*$%&|<>]+"))
    passages = F.col("passages")
    whole = F.length("text")
    return measured.select(
        "doc_id",
        "lang",
        F.size("words").cast("long").alias("n_words"),
        (whole - counts[1]).cast("long").alias("word_chars"),
        symbols.cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct(passages)) == F.size(passages), 0)
        .otherwise(_covered(passages))
        .cast("long")
        .alias("n_repeat_words"),
        F.array(*counts, F.length(rest)).cast("array<long>").alias("characters"),
        F.array(*common, F.size("words") - F.size("hits")).cast("array<long>").alias("common"),
    )


def _spaces_to_blanks(text: Column) -> Column:
    return F.regexp_replace(text, r"[\x09-\x0D]", " ")


def _shares(histogram: Column) -> Column:
    total = F.aggregate(histogram, F.lit(0).cast("long"), lambda a, b: a + b)
    return F.transform(histogram, lambda n: n / F.greatest(total, F.lit(1)))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Distance of two histograms of shares: 0 for equal ones, 1 for disjoint."""

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    total = F.aggregate(terms, F.lit(0.0), lambda a, b: a + b)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def language_references(measured: DataFrame) -> DataFrame:
    """Shares over all texts of each language: (reference_lang,
    reference_characters, reference_common)."""

    def summed(name: str, bins: int) -> Column:
        return F.array(*[F.sum(F.col(name)[k]) for k in range(bins)])

    return measured.where("lang is not null").groupBy(F.col("lang").alias("reference_lang")).agg(
        _shares(summed("characters", len(CHARACTER_CLASSES) + 1)).alias("reference_characters"),
        _shares(summed("common", len(COMMON_WORDS) + 1)).alias("reference_common"),
    )


def judge_quality(docs: DataFrame) -> DataFrame:
    """A row for each row of docs (doc_id, text, lang, ...): doc_id, n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    character_distance, word_distance and kept.

    The character distance is null for texts under its length guard, the word
    distance for texts without words, and both for texts without a language,
    which only the counts judge.  Empty and null texts fail.  Other columns are ignored.
    """
    measured = stored(text_measures(docs), "text-measures")
    references = stored(language_references(measured), "language-references")
    if references.count() <= MAX_BROADCAST_LANGUAGES:
        references = F.broadcast(references)
    own = measured.join(references, measured.lang == references.reference_lang, "left")
    characters = jensen_shannon(_shares(F.col("characters")), F.col("reference_characters"))
    words = jensen_shannon(_shares(F.col("common")), F.col("reference_common"))
    judged = own.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        ((F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))).alias(
            "base_failed"
        ),
        F.when(F.col("word_chars") >= GUARD_CHARACTERS, characters).alias("character_distance"),
        F.when(F.col("n_words") > 0, words).alias("word_distance"),
    )
    by_chance = WORD_DISTANCE_BY_CHANCE / F.sqrt(F.greatest("n_words", F.lit(1)))
    far = (F.coalesce("character_distance", F.lit(0.0)) > MOST_CHARACTER_DISTANCE) | (
        F.coalesce("word_distance", F.lit(0.0)) > F.greatest(F.lit(MOST_WORD_DISTANCE), by_chance)
    )
    return judged.withColumn("kept", ~F.col("base_failed") & ~far)
