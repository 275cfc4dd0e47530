"""Toxicity scores on texts with made-up insults."""

import numpy as np
from pyspark.sql import functions as F

from seatlens.llm import toxicity
from tests.llm.rows import documents, odd_texts, prose


def insulted(k: int) -> str:
    # Invented insults: one whole word, one stem with changing endings.
    words = prose(k, 60).split()
    for at in range(5, 60, 20):
        words[at] = "zorkel" if k % 8 else f"brumf{words[at]}"
    return " ".join(words)


def test_held_out_texts_are_told_apart(spark):
    texts = [insulted(k) if k % 4 == 0 or k % 9 == 0 else prose(k, 60) for k in range(900)] + odd_texts()
    toxic = [int(k % 4 == 0 or k % 9 == 0) for k in range(900)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(k, t) for k, t in enumerate(toxic) if k % 3] + [(None, 1), (1, None), (2, 7)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity_model(docs, labels)
    assert any("zorkel".startswith(c.strip()) for c in model.cues) and any(c.startswith("brum") or "brumf".startswith(c) for c in model.cues)
    scored = docs.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held"), toxicity.toxicity_score(F.col("text"), model).alias("p"))
    rows = scored.collect()
    assert len(rows) == len(texts) and all(0 <= r["p"] <= 1 for r in rows)
    held = [(r["p"] >= 0.5) == toxic[r["doc_id"]] for r in rows if r["held"] and r["doc_id"] < 900]
    assert len(held) > 120 and np.mean(held) > 0.98
    assert all(r["p"] < 0.5 for r in rows if r["doc_id"] >= 900)


def test_words_of_a_text_copied_often_are_no_cues(spark):
    copied = prose(1, 80).replace("a", "q")
    rows = [(1, copied)] * 300 + [(0, prose(k, 80)) for k in range(300)] + [(1, insulted(k)) for k in range(1000, 1060)]
    texts = toxicity._without_copies(spark.createDataFrame(rows, "toxic int, text string"))
    assert texts.count() == 361
    assert all(c[:4] in ("zork", "zor", "brum", "bru", "zork ") for c in toxicity.find_cues(texts))


def test_without_labels_or_texts_scores_are_even(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    for texts in ([], ["a b", None]):
        docs = documents(spark, texts)
        model = toxicity.fit_toxicity_model(docs, none)
        scores = docs.select(toxicity.toxicity_score(F.col("text"), model).alias("p")).collect()
        assert [round(r["p"], 6) for r in scores] == [0.5] * len(texts)


def test_repeated_votes_count_once():
    rng = np.random.default_rng(0)
    known = np.concatenate([np.repeat([0.0, 1.0], 500), [np.nan]])
    vote = np.concatenate([rng.random(500) < 0.2, rng.random(500) < 0.6, [True]]).astype(float)[:, None]
    one, many = (toxicity.label_chances(np.repeat(vote, n, 1), known)[-1] for n in (1, 20))
    assert abs(one - 0.75) < 0.05 and abs(one - many) < 0.02
