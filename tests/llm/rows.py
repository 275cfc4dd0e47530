"""Small tables for the corpus tests; all texts are made up."""

from __future__ import annotations

import random

WORDS = "amber basin cedar delta ember fjord grove haven islet jetty knoll ledge marsh north ocean pearl quartz ridge slope tower".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ed", "ing"]) for _ in range(words))


def odd_texts() -> list[str | None]:
    return [None, "", " \n\t ", "one", "two words", "no-break space", "Ärger ñandú 漢字 🙂", "x" * 70_000, "a  b\n\n c " * 9000]


def documents(spark, texts, **columns):
    """doc_id counts from 0; extra columns carry names that operators use inside."""
    rows = [(k, t, "en", f"s{k % 3}" if k % 7 else None, len(t or ""), "x", 1) for k, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, set_key string, score int"
    )
