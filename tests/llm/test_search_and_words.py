"""Fingerprints, ranked search and spelling variants against plain versions, and ids that must come back unchanged."""

from __future__ import annotations

import collections
import os
import re
from importlib import resources

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import decontaminate, ranked_search, sanitise, secret_scan, set_join, spelling, winnowing

ODD_TEXTS = ["", None, " \n\t ", "one", "One  TWO three", "a b c d e f g h i j k l m n o p a b c d e f g h i j", "x " * 40,
             "字词句子 mixed 字词句子", "lo ra mi ten sol gar bin " * 300]


def test_fingerprint_keeps_the_rightmost_least_hash_of_every_window(spark):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS)], "id int, text string")
    runs = winnowing.fingerprint(F.col("text"), 5, 1)  # with windows of one, every run is chosen
    for all_runs, chosen in rows.select(runs, winnowing.fingerprint(F.col("text"), 5, 4)).collect():
        hashes = [r["hash"] for r in all_runs]
        assert [r["position"] for r in all_runs] == list(range(len(hashes)))
        want = []
        for start in range(max(1, len(hashes) - 3) if hashes else 0):
            window = hashes[start : start + 4]
            place = start + len(window) - 1 - window[::-1].index(min(window))
            want += [place] if place not in want else []
        assert [(r["position"], r["hash"]) for r in chosen] == [(p, hashes[p]) for p in want]


def test_shared_passages_share_a_fingerprint(spark):
    passage = "gold river seven maps under cold stone light"  # five words and a window of four: eight words are enough
    rows = spark.createDataFrame([(f"aa bb cc {passage} dd ee", f"ff {passage.upper()}\n gg hh ii jj")], "a string, b string")
    both = [winnowing.fingerprint(F.col(c))["hash"] for c in ("a", "b")]
    assert 0 < rows.select(winnowing.likeness(*both)).first()[0] < 1
    empty = winnowing.fingerprint(F.lit(""))["hash"]
    assert rows.select(winnowing.likeness(empty, empty), winnowing.likeness(both[0], empty)).first()[:] == (1.0, 0.0)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ranked_search_equals_scoring_every_document(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    plain = duckdb.connect()
    for table in ("documents", "benchmark"):
        plain.sql(f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'")
    want = plain.sql(resources.files("strata.llm").joinpath("ranked_search.sql").read_text()).fetchall()
    got = [tuple(r) for r in ranked_search.benchmark_neighbours(spark, data_dir).collect()]
    assert collections.Counter(got) == collections.Counter(want) and got


def test_ranked_search_with_ties_nulls_and_no_rows(spark):
    data = [(2**60 + 3, "red fox", "r"), (2**60 + 1, "red fox", "r"), (None, "red fox", "r"), (4, None, "r"), (5, "", "r"), (6, "blue", "r")]
    documents = spark.createDataFrame(data, "doc_id long, text string, rank string")
    items = spark.createDataFrame([("a", "Fox!"), ("b", None), ("c", "zzz"), (None, "blue")], "item_id string, text string")
    found = {(r["item_id"], r["rank"], r["doc_id"]) for r in ranked_search.search(documents, items).collect()}
    assert found == {("a", 1, 2**60 + 1), ("a", 2, 2**60 + 3), ("a", 3, None), (None, 1, 6)}
    assert ranked_search.search(documents.limit(0), items).isEmpty() and ranked_search.search(documents, items.limit(0)).isEmpty()


def brute_near(words):
    def one_error(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        long, short = (a, b) if len(a) > len(b) else (b, a)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    return {(a, b) for a in words for b in words if one_error(a, b)}


def test_near_words_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    words = {"".join(rng.choice(list("abé"), rng.integers(1, 8))) for _ in range(400)}
    long = "".join(rng.choice(list("abc"), 200))  # beyond the trie, and at its edge
    words |= {long, long[1:], long[:-1], long[:90] + "x" + long[91:], "x" + long[1:], long[:40], long[:41], long[:39] + "z", long[1:41]}
    found = spelling.near_words(spark.createDataFrame([(w,) for w in words], "word string"))
    pairs = [tuple(r) for r in found.collect()]
    assert len(pairs) == len(set(pairs)) and set(pairs) == brute_near(words)


def test_spelling_forms_follow_the_more_frequent_word(spark):
    text = "river " * 40 + "rivers " * 9 + "riverz " * 4 + "RIVEERZ " * 2 + "stone " * 5 + "stome " * 3 + "tiny"
    documents = spark.createDataFrame([(text, 1), (None, 2), ("", 3)], "text string, word int")
    found = {r["word"]: tuple(r)[1:] for r in spelling.document_spelling_forms(documents, min_count=2).collect()}
    assert found == {
        "river": (None, "river", 40, 2, None), "rivers": ("river", "river", 9, 2, 40), "riverz": ("river", "river", 4, 3, 40),
        "riveerz": ("riverz", "river", 2, 1, 4), "stone": (None, "stone", 5, 1, None), "stome": (None, "stome", 3, 1, None)}
    assert spelling.document_spelling_forms(documents.limit(0)).isEmpty()


def test_large_ids_survive_beside_null_ones(spark):
    # Keys and addresses invented for this test.
    text = "token: abcdefgh12 jo.x@mail.example.com and a benchmark item long enough to be searched"
    ids = [2**60 + 1, 2**60 + 3, None]
    documents = spark.createDataFrame([(i, text + " x" * n) for n, i in enumerate(ids)], "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([(2**60 + 5, "a benchmark item long enough to be searched"), (None, "zz")], "item_id long, text string")
    for found in (secret_scan.scan_secrets(documents), sanitise.find_disclosures(documents),
                  set_join.jaccard_components(documents), decontaminate.benchmark_matches(documents, items)):
        assert {r["doc_id"] for r in found.collect()} == set(ids)
    assert {r["item_id"] for r in found.collect()} == {2**60 + 5}
    named = documents.select(F.concat(F.lit("a"), F.coalesce("doc_id", F.lit(0))).alias("doc_id"), "text")
    assert set_join.jaccard_components(named, percent=50).select("component_id").distinct().collect() == [("a0",)]


def test_paths_addresses_and_long_words_are_no_secrets():
    allowed = re.compile("|".join(secret_scan.ALLOWED))
    for text in ("/usr/local/lib/python3/site-packages/numpy", "/blog/2021/the-quick-brown-fox-jumps-over",
                 "https://example.org/2024/05/my-favourite-pumpkin-soup/", "Donaudampfschiffahrt2gesellschaft"):
        assert secret_scan.find_secrets(text, allowed) == ([], [])
    key = "q8Zx0Lw3Vn7Rb2Tk9Yc4Hd6J"  # invented for this test
    text = f"/srv/tokens/{key}/file"
    assert [text[a:b] for _, a, b in secret_scan.find_secrets(text, allowed)[1]] == [f"/{key}/"]


def test_short_benchmark_items_stand_as_whole_words(spark):
    items = spark.createDataFrame([(1, "blue whale"), (2, " ")], "item_id int, text string")
    texts = ["a Blue\nwhale.", "blue whales", "navyblue whale", "blue  whale", "navyblue whale, blue whale"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert {r["doc_id"] for r in decontaminate.benchmark_matches(documents, items).collect()} == {0, 4}


def test_personal_data_equals_plain_patterns(spark, odd):
    texts = spark.read.parquet(os.path.join(odd, "documents.parquet")).select("text").dropna()
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for (text,) in texts.collect():
        found = [(a, b) for kind, a, b in sanitise.find_entities(text) if kind == "email"]
        assert found == [m.span() for m in email.finditer(text)]
