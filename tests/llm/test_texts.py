"""Operators on single texts against plain versions and the libraries."""

import re
from collections import Counter

import numpy as np
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seatlens.llm import byte_bpe, personal_data, quality_model, quality_rules, token_counts
from seatlens.llm.queries import tokenizer_path
from tests.llm.rows import documents, odd_texts, prose

RANKS = "byte_bpe_multi_50k.tiktoken"


def test_token_counts_equal_the_library(spark):
    texts = [*odd_texts(), "a<|endoftext|>b", "it's we'll  x", "࢏\U000323b0 new letters", *(prose(k, 50) for k in range(30))]
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    got = token_counts.token_counts(documents(spark, texts), tokenizer_path("byte_bpe_50k.json")).collect()
    want = {k: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for k, t in enumerate(texts)}
    assert {r["doc_id"]: r["n_tokens"] for r in got} == want
    assert token_counts.token_counts(documents(spark, []), tokenizer_path("byte_bpe_50k.json")).count() == 0


def test_long_texts_encode_as_a_whole_and_decode_to_their_bytes(spark):
    with open(tokenizer_path(RANKS), "rb") as file:
        encoding = byte_bpe.load_encoding(file.read())
    assert isinstance(encoding, tiktoken.Encoding)
    for text in (prose(1, 300), "a   b \n c' s  's " * 40, "word" * 100, " " * 99 + "x"):
        assert "".join(byte_bpe.safe_pieces(text, 37)) == text
        pieces = [i for p in byte_bpe.safe_pieces(text, 37) for i in encoding.encode_ordinary(p)]
        assert pieces == encoding.encode_ordinary(text)
    texts = odd_texts()
    encoded = byte_bpe.encode_documents(documents(spark, texts), tokenizer_path(RANKS))
    decoded = byte_bpe.decode_documents(encoded, tokenizer_path(RANKS)).collect()
    assert {r["doc_id"]: bytes(r["decoded"]).decode() for r in decoded} == {k: t or "" for k, t in enumerate(texts)}


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    def right(kind, found):
        digits = re.sub("[^0-9]", "", found)
        if kind == "ip":
            return all(int(p) <= 255 for p in found.split("."))
        if kind == "card":
            return 13 <= len(digits) <= 19 and personal_data.passes_luhn(digits)
        return kind == "email" or 9 <= len(digits) <= 15

    return [
        (n, *m.span()) for n, (k, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text) if right(k, m[0])
    ]


# Made-up addresses and numbers.
CARD = "4111111111111111"
AWKWARD = [
    "a@b.c@d.e x.y@z q@r..s me@host.example.org,",
    "1.2.3.4.5.6.7.8 300.1.1.1 0001.2.3.4 1.2.3",
    f"{CARD} 4111-1111 1111-1111 12  {CARD}1 +1 (234) 555-6789 +49 30 1234567 +1..2",
    "@a.b +1 2 5 - 6 @@ x@y.z.",
]


def test_patterns_equal_plain_matching():
    import random

    rng = random.Random(3)
    texts = AWKWARD + ["".join(rng.choice("0123459.@+- (a)") for _ in range(60)) for _ in range(3000)]
    for text in texts:
        assert personal_data.pattern_spans(text) == plain_spans(text), text


def test_random_field_adds_values_that_run_together_and_nothing_to_clean_texts(spark):
    some = [f"{prose(k, 9)} 4{k:03d}000000000000 {prose(k + 1, 5)}" for k in range(9)]
    cards = [t for k in range(3000) if personal_data.passes_luhn(d := f"4{k:04d}00000000{k % 997:03d}") for t in [f"pay {d} now"]]
    clean = [f"{prose(k, 20)} in 19{k:02d} or {k} of 1200 parts" for k in range(60)]
    weights = personal_data.fit_weights(cards + clean)
    (found, added), *rest = personal_data.find_spans([f"see {CARD} {CARD} there", *clean], weights)
    assert found == [] and [(k, e - s) for k, s, e in added] == [(2, 16), (2, 16)]
    assert all(r == ([], []) for r in rest)
    assert personal_data.find_spans(["no clue", "an @ alone"], weights) == [([], []), ([], [])]
    masked = personal_data.mask_personal_data(documents(spark, [f"a {CARD}, b@c.de", None, *some]), weights).collect()
    assert masked[0]["text"] == "a [CARD], [EMAIL]" and masked[1]["text"] is None
    assert personal_data.personal_data(documents(spark, []), weights).count() == 0


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    passages = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    counts, covered = Counter(passages), set()
    for k, p in enumerate(passages):
        covered |= set(range(k, k + 5)) if counts[p] > 1 else set()
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_quality_measures_equal_plain_counts(spark):
    texts = [*odd_texts(), "a b c d e f a b c d e", "q " * 12, "x\ny\nx\n\nx #$", *(prose(k, 60) for k in range(40))]
    rows = quality_rules.judge_quality(documents(spark, texts)).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert {r["doc_id"]: tuple(r[n] for n in names) for r in rows} == {k: measures(t) for k, t in enumerate(texts)}


def test_texts_far_from_their_language_fail_and_short_ones_are_not_judged(spark):
    texts = [prose(k, 80) for k in range(60)] + [prose(99, 80).upper().replace(" ", "!! "), "LOUD " + prose(7, 11)]
    rows = {r["doc_id"]: r for r in quality_rules.judge_quality(documents(spark, texts)).collect()}
    assert all(rows[k]["kept"] for k in range(60))
    assert not rows[60]["kept"] and rows[61]["kept"] and rows[61]["character_distance"] is None


def test_long_texts_without_function_words_fail(spark):
    def sentence(k, words):
        return " ".join(f"the {w} of" if at % 3 == 0 else w for at, w in enumerate(prose(k, words).split()))

    texts = [sentence(k, 90) for k in range(60)] + [prose(98, 400), prose(99, 20), sentence(97, 12)]
    rows = {r["doc_id"]: r for r in quality_rules.judge_quality(documents(spark, texts)).collect()}
    assert [k for k in rows if not rows[k]["kept"]] == [60]
    assert rows[60]["word_distance"] > quality_rules.MOST_WORD_DISTANCE


def test_quality_model_tells_held_out_texts_apart(spark):
    texts = [prose(k, 60) if k % 2 else prose(k, 60).replace(" ", "*** ") for k in range(400)] + [None, "", "x"]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(k, k % 2) for k in range(400)] + [(None, 1), (5000, None)], "doc_id long, quality int")
    model = quality_model.fit_quality_model(docs, labels)
    rows = docs.select(
        "doc_id", quality_model.held_out(F.col("doc_id")).alias("held"), quality_model.quality_score(F.col("text"), model).alias("p")
    ).collect()
    held = [r for r in rows if r["held"] and r["doc_id"] < 400]
    assert len(held) > 90 and np.mean([(r["p"] >= 0.5) == r["doc_id"] % 2 for r in held]) > 0.98
    assert all(0 <= r["p"] <= 1 for r in rows)


def test_without_labels_all_scores_are_even(spark):
    docs = documents(spark, ["a b", None])
    model = quality_model.fit_quality_model(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r[0] for r in docs.select(quality_model.quality_score(F.col("text"), model)).collect()] == [0.5, 0.5]


def test_very_long_runs_of_blanks_encode_and_decode(spark):
    with open(tokenizer_path(RANKS), "rb") as file:
        encoding = byte_bpe.load_encoding(file.read())
    for blank in (" " * 60_000, "\n \t" * 20_000):
        for text in (f"a b{blank}word  x", f"{blank}'s", f"x {blank}", blank):
            assert byte_bpe.encode(text, encoding).tolist() == encoding.encode_ordinary(text)
    text = f"one{' ' * 2_000_000}word"
    assert encoding.decode_bytes(byte_bpe.encode(text, encoding).tolist()).decode() == text


def test_evidence_reaches_all_repeats_of_a_value():
    # 60 repeats in a chain, with made-up scores.  The exact chances follow from
    # passing evidence once along the chain and back.
    n, labels = 60, personal_data.LABELS
    rng = np.random.default_rng(3)
    weights = personal_data.fit_weights([f"{prose(k, 4)} 4{k:015d} {prose(k, 2)}" for k in range(9)])
    links = np.stack([np.arange(n - 1), np.arange(1, n)], 1)
    scores = rng.normal(0, 0.1, (n, labels))
    scores[0, 2] += 9
    got = personal_data.settled_beliefs(scores, np.empty((0, 2), int), links, weights)
    forward, backward = np.zeros((n, labels)), np.zeros((n, labels))
    for k in range(1, n):
        forward[k] = np.logaddexp.reduce((scores[k - 1] + forward[k - 1])[:, None] + weights.skip, axis=0)
    for k in range(n - 2, -1, -1):
        backward[k] = np.logaddexp.reduce((scores[k + 1] + backward[k + 1])[None, :] + weights.skip, axis=1)
    want = scores + forward + backward
    want = np.exp(want - want.max(1, keepdims=True))
    assert np.abs(got - want / want.sum(1, keepdims=True)).max() < 0.01
