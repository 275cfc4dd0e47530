"""Operators across rows against brute force."""

import base64
import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from seatlens.llm import components, mixing, near_duplicates, url_rules, vector_duplicates, warc
from tests.llm.rows import documents, odd_texts, prose


def groups(n, links):
    low = list(range(n))
    while True:
        new = list(low)
        for a, b in links:
            new[a] = new[b] = min(new[a], new[b])
        if new == low:
            return low
        low = new


def test_components_equal_a_plain_search(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(k, k + 1) for k in range(300, 360)]
    got = components.connected_components(spark.createDataFrame([*links, (4, 4)], "a long, b long")).collect()
    low = groups(361, links)
    touched = {x for a, b in links if a != b for x in (a, b)}
    assert {r["node"]: r["component"] for r in got} == {k: low[k] for k in touched}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def near_copies(base: str, copies: int, edits: int, seed: int) -> list[str]:
    rng, out = random.Random(seed), []
    for _ in range(copies):
        words = base.split()
        for _ in range(rng.randrange(edits)):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
        out.append(" ".join(words))
    return out


def test_near_duplicates_equal_all_pairs(spark):
    common = prose(1000, 40)
    texts = [*odd_texts(), *near_copies(prose(1, 120), 60, 9, 1), *near_copies(prose(2, 90), 4, 3, 2)]
    texts += [f"{common} {prose(k, 30)}" for k in range(40)] + [prose(3, 80)] * 30 + [prose(3, 80).upper()]
    rule = near_duplicates.Similarity(words=3, percent=80)
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set())
    links = [
        (i, j) for j in range(len(sets)) for i in range(j)
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])
    ]
    docs = documents(spark, texts)
    got = near_duplicates.near_duplicate_groups(docs, rule).collect()
    low = groups(len(texts), links)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {k: (len(s), low[k]) for k, s in enumerate(sets)}
    kept = near_duplicates.one_of_each_group(docs.unionByName(docs.where("doc_id in (9, 3)")), rule)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [k for k in range(len(texts)) if low[k] == k]


def test_blank_rows_stay_when_a_document_repeats(spark):
    rows = [(1, prose(1, 30))] * 2 + [(2, " \n")] * 2 + [(None, None)] * 3 + [(3, prose(3, 30))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_duplicates.one_of_each_group(docs).collect()
    assert sorted(map(str, kept)) == sorted(str(r) for r in docs.collect()[1:])


def test_many_short_sets_are_compared_in_blocks(spark, monkeypatch):
    sets = spark.range(7000).selectExpr("cast(cast(id as string) as binary) set_key", "array(1L, 2L, id + 3) hashes")
    own = sets.select("set_key", "set_key")
    cells = near_duplicates._open_groups(sets.selectExpr("set_key", "binary('0')"), own, sets).groupBy("cell").count()
    assert cells.agg({"count": "max"}).first()[0] < 4500
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 20)
    words = prose(5, 30).split()
    texts = [" ".join([*words[:15], f"name{k}", *words[15:]]) for k in range(150)] + [prose(6, 30)]
    rule = near_duplicates.Similarity(words=3, percent=80)
    found = near_duplicates.near_duplicate_groups(documents(spark, texts), rule).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {k: 0 for k in range(150)} | {150: 150}


def test_close_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((150, 16))
    near = [base[k % 5] + rng.normal(0, 0.08, 16) for k in range(200)]
    rows = [*base, *near, *([base[7]] * 20), 3 * base[8]]
    odd = [None, [], [0.0] * 16, [None, *[1.0] * 15], [float("nan")] * 16, [float("inf"), *[1.0] * 15], [1.0, 2.0]]
    table = [(k, None if v is None else list(map(lambda x: None if x is None else float(x), v)), "x") for k, v in enumerate([*rows, *odd])]
    vectors = spark.createDataFrame(table, "vec_id long, embedding array<double>, buckets string")
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    np.fill_diagonal(close, False)
    low = groups(len(rows), np.argwhere(np.triu(close)))
    want = {k: (int(close[k].sum()), low[k]) for k in range(len(rows))} | {k + len(rows): (0, k + len(rows)) for k in range(len(odd))}
    got = vector_duplicates.near_duplicate_vectors(vectors).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == want


def test_large_buckets_in_blocks_give_the_same_links(spark, monkeypatch):
    rng = np.random.default_rng(2)
    rows = rng.standard_normal(8) + rng.normal(0, 0.25, (120, 8))
    vectors = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(rows)], "vec_id long, embedding array<double>")
    whole = sorted(vector_duplicates.near_duplicate_vectors(vectors).collect())
    monkeypatch.setattr(vector_duplicates, "BLOCK_ROWS", 16)
    assert sorted(vector_duplicates.near_duplicate_vectors(vectors).collect()) == whole
    assert sum(r["n_links"] for r in whole) > 0


def test_a_task_stays_bounded_when_most_vectors_share_a_bucket(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "BLOCK_ROWS", 10)
    monkeypatch.setattr(vector_duplicates, "TASK_ROWS", 200)
    tables = vector_duplicates.HashTables(0.95, 2.5, 4, 3)
    classes = spark.range(400).selectExpr("cast(cast(id as string) as binary) vector_key", "array(5L, 6L, id) buckets")
    parts = vector_duplicates._cells(classes, tables, 400).groupBy("part").count().collect()
    assert sum(r["count"] for r in parts) == 2 * 400 * 40 + 400
    assert max(r["count"] for r in parts) < 3 * 200


def test_urls_meet_their_longest_rule(spark):
    urls = [None, "", "no scheme/x", "http://EXAMPLE.org/es/a?b#c", "http://a.b.example.org/en/17", "https://org/", "http://org",
            "http://notexample.org/es/", "http://x.com/fr/de/", "ftp://com/de/1://x/", "http://..com/de/", "http://example.org/es/a?b#c"]
    pages = spark.createDataFrame([(k, u, "r") for k, u in enumerate(urls)] + [(3, urls[3], "r")], "page_id long, url string, rule string")
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/de/", "block")]
    got = url_rules.judge_urls(pages, url_rules.rules_from(pages, [*rules, rules[0]]))
    assert got.count() == len(urls) + 1
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in got.collect()}
    block = {3: "example.org/es/", 4: "example.org/en/1", 9: "com/de/", 10: "com/de/", 11: "example.org/es/"}
    allow = {5: "org/", 7: "org/"}
    assert found == {k: (block[k], "block") if k in block else (allow.get(k), "allow") for k in range(len(urls))}
    none = url_rules.judge_urls(pages, url_rules.rules_from(pages, []), otherwise="block")
    assert {r["verdict"] for r in none.collect()} == {"block"}


def test_mix_meets_the_targets_and_repeats(spark):
    texts = [*odd_texts(), *(prose(k, 20 + k) for k in range(150))]
    mix = mixing.Mix(block_words=16, shards=7)
    rows = mixing.words_taken(documents(spark, texts), mix).collect()
    taken, targets = defaultdict(int), {}
    for r in rows:
        assert r["taken"] <= 2 * r["size"]
        taken[r["source_size"]] += r["taken"]
        targets[r["source_size"]] = r["target"]
    assert len(rows) == len(texts) and all(abs(taken[s] - t) <= 1 for s, t in targets.items())
    assert sorted(mixing.words_taken(documents(spark, texts), mix).collect()) == sorted(rows)
    mixed = mixing.mixed_documents(documents(spark, texts), mix).collect()
    assert sum(len((r["text"] or "").encode().split()) for r in mixed) == sum(taken.values())
    assert all(r["n_chars"] == len(r["text"]) for r in mixed)
    assert all(r["text"] in texts[r["doc_id"]] for r in mixed)
    assert mixing.words_taken(documents(spark, [])).count() == 0


def test_permutation_reaches_every_number_once():
    for size in (1, 2, 5, 64, 1000):
        assert sorted(mixing.permuted(np.arange(size), size, 3)) == list(range(size))


def test_archives_read_back_in_ranges_of_any_length(spark, scratch_dir):
    html = [None, "", "<p>é</p>", prose(1, 900), "<p>é</p>", "WARC/1.1\r\n", "x" * (17 << 20), "<p>é</p>"]
    pages = spark.createDataFrame([(k, None if k == 2 else f"http://a/{k}\n", h, 1) for k, h in enumerate(html)], "page_id long, url string, html string, digest int")
    folder = os.path.join(scratch_dir, "archives")
    warc.write_archives(pages.repartition(2), folder)
    want = {}
    for k, h in enumerate(html):
        data = (h or "").encode()
        first = min(j for j, other in enumerate(html) if (other or "") == (h or ""))
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want[f"<urn:page:{k}>"] = (len(data), digest, None if first == k else f"<urn:page:{first}>")
    for length in (700, 1 << 26):
        rows = warc.read_archives(spark, folder, length).drop("payload").collect()
        assert len(rows) == len(html)
        assert {r["record_id"]: (r["payload_bytes"], r["payload_digest"], r["refers_to"]) for r in rows} == want


def test_ranges_and_draws_are_spread_over_tasks(spark, scratch_dir):
    pages = spark.range(300).selectExpr("id page_id", "'u' url", "repeat(uuid(), 40) html").repartition(3)
    warc.write_archives(pages, os.path.join(scratch_dir, "many"))
    tasks = [warc.read_archives(spark, os.path.join(scratch_dir, "many"), b).rdd.getNumPartitions() for b in (50_000, 5000)]
    assert 3 <= tasks[0] < tasks[1] / 5
    shares = [mixing.SourceShare(0, "s", 1_000_000, 900_000.0)]
    sizes = spark.createDataFrame([("s", 1)], "source string, size long")
    assert mixing._draws(sizes, shares, mixing.Mix(block_words=4)).rdd.getNumPartitions() == 4


def test_damaged_archives_fail(spark, scratch_dir):
    packed = bytearray(warc.members(warc.record(1, "u", os.urandom(5000), None, "2025-01-01T00:00:00Z")))
    path = os.path.join(scratch_dir, "a.warc.gz")
    with open(path, "wb") as file:
        file.write(packed[:3000])
    with pytest.raises(Exception, match="ends inside a record"):
        list(warc.records_in_range(path, 0, 3000))
