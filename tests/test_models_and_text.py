"""Recommenders, nearest neighbours, trees and text jobs checked against brute-force Python."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest
from strata.plans import filings


def _py_tokens(text: str, stops: set[str]) -> list[str]:
    up = unicodedata.normalize("NFKD", text).upper()
    return [t for t in re.findall(r"[A-Z]+", up) if len(t) > 1 and t not in stops]


def test_document_tokens_and_tfidf_match_python(spark, sf0001):
    texts = {r["url"]: r["text"] for r in filings.document_texts(spark, sf0001).collect()}
    stops = set(r["word"] for r in filings.stop_word_list(spark, sf0001).collect())
    toks = defaultdict(list)
    for r in filings.document_tokens(spark, sf0001).collect():
        toks[r["url"]].append((r["position"], r["token"]))
    for url, text in texts.items():
        assert [t for _, t in sorted(toks[url])] == _py_tokens(text, stops)
    docs = {u: _py_tokens(t, stops) for u, t in texts.items()}
    total = Counter(t for ts in docs.values() for t in ts)
    vocab = set(sorted(total, key=lambda t: (-total[t], t))[:1000])
    df_ = Counter(t for ts in docs.values() for t in set(ts) if t in vocab)
    n = len(docs)
    got = {(r["url"], r["term"]): r["weight"] for r in filings.document_tfidf(spark, sf0001).collect()}
    for url, ts in docs.items():
        tf = Counter(t for t in ts if t in vocab)
        raw = {t: c * (math.log((1 + n) / (1 + df_[t])) + 1) for t, c in tf.items()}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        for t, v in raw.items():
            assert got[(url, t)] == pytest.approx(v / norm)


def _plan_steps(plan):
    children = plan.children()
    return [plan.nodeName(), *(name for i in range(children.size()) for name in _plan_steps(children.apply(i)))]


def test_term_counts_are_made_once_and_for_the_vocabulary_only(spark):
    documents = spark.createDataFrame([("a", ["X", "X", "Y"]), ("b", ["X", "Z"])], "url string, tokens array<string>")
    weights = filings.tfidf_weights(documents, 1)
    assert {(r["url"], r["term"], r["tf"], r["weight"]) for r in weights.collect()} == {("a", "X", 2, 1.0), ("b", "X", 1, 1.0)}
    assert "Generate" not in _plan_steps(weights._jdf.queryExecution().optimizedPlan())
