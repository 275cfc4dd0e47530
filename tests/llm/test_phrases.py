"""Phrase mining against a plain count of all phrases."""

import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from seatlens.llm import phrases
from tests.llm.rows import documents, odd_texts, prose


def plain_phrases(rows, rules):
    found, total = defaultdict(Counter), Counter()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(lower)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, rules.words + 1):
                found[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in found.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= rules.least}
        inside = {
            p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
            if 100 * a >= rules.covered * frequent[p[i : i + k]]
        }
        best = []
        for p, a in frequent.items():
            cuts = [(counts[p[:k]], counts[p[k:]]) for k in range(1, len(p))]
            score, _, first, rest = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
            if p not in inside:
                best.append((-score, -a, " ".join(p).encode(), first, rest))
        for rank, (score, a, phrase, first, rest) in enumerate(sorted(best)[: rules.top], 1):
            out.append((lang, rank, phrase.decode(), -a, first, rest, total[lang], -score))
    return sorted(out)


def test_phrases_equal_a_plain_count(spark):
    texts = [*odd_texts(), "One two, one two. ONE two\none\ttwo; three one two three", *(prose(k, 120) for k in range(60))]
    texts += [f"{prose(k, 3)} all of the same words {prose(k + 1, 3)}" for k in range(20)]
    rows = [(k, None if k % 9 == 0 else ["en", "de"][k % 2], t, "x") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, word string")
    for rules in (phrases.PhraseRules(least=3), phrases.PhraseRules(words=3, least=5, top=7)):
        want = plain_phrases([r[1:3] for r in rows], rules)
        assert len(want) > 10
        assert sorted(map(tuple, phrases.mine_phrases(docs, rules).collect())) == want
    assert phrases.mine_phrases(documents(spark, [])).count() == 0


def test_a_full_table_loses_no_frequent_phrase(spark, monkeypatch):
    docs = documents(spark, [prose(k, 150) for k in range(40)])
    rules = phrases.PhraseRules(least=4)
    whole = sorted(phrases.mine_phrases(docs, rules).collect())
    monkeypatch.setattr(phrases, "TABLE_DIGITS", 7)
    monkeypatch.setattr(phrases, "COUNTED_ROWS", 50)
    monkeypatch.setattr(phrases, "COUNTED_WORDS", 20)
    assert sorted(phrases.mine_phrases(docs, rules).collect()) == whole and whole


def shuffled_bytes(plan):
    """The bytes that an executed plan passed on in its shuffles, before compression."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return shuffled_bytes(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return shuffled_bytes(plan.plan())
    own = plan.metrics().apply("dataSize").value() if kind == "ShuffleExchangeExec" else 0
    return own + sum(shuffled_bytes(plan.children().apply(k)) for k in range(plan.children().size()))


def test_rare_phrases_take_few_bytes_in_shuffles(spark):
    rng = np.random.default_rng(1)
    docs = documents(spark, [" ".join(map(str, rng.integers(0, 5000, 200_000)))]).select("lang", "text").coalesce(1)
    words = phrases.GroupTable(spark.range(1).select((F.col("id") - 1).alias("group")))
    words.rows[:] = np.uint64(2**64 - 1)
    counted = phrases._perhaps_frequent(phrases.word_occurrences(docs, words), 30)
    assert counted.collect() == []
    size = shuffled_bytes(counted._jdf.queryExecution().executedPlan())
    assert 0 < size < 12 * 200_000


def test_scores_pass_64_bits_without_rounding(spark):
    n = 3 * 10**17
    row = spark.createDataFrame([(n - 1, [n, n - 1], [n, n - 1])], "n long, heads array<long>, tails array<long>")
    assert row.select(phrases._weakest_cut(2)["score"]).first()[0] == 2_000_000 * (n - 1) // (2 * n)


def test_order_matters_in_a_joined_group():
    a, b = np.array([1, 2, 3]), np.array([2, 1, 3])
    assert len(set(phrases.joined_group(a, b).tolist())) == 3
