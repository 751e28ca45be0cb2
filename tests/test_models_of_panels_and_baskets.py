"""Model checks, logistic fits, association rules, folded reviews and text forms against plain computations."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from strata.functions.distributions import chi2_sf
from strata.operators.itemsets import association_rules
from strata.operators.logistic import logistic_fit, logistic_probability
from strata.operators.regression import assumption_checks, ols_fit
from strata.plans import filings


def test_chi_square_tails():
    # Values of printed tables.
    assert chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, rel=1e-9)
    assert chi2_sf(21.02606981748307, 12) == pytest.approx(0.05, rel=1e-9)
    assert chi2_sf(7.814727903251179, 3) == pytest.approx(0.05, rel=1e-9)
    assert chi2_sf(0.0, 4) == 1.0


def _r_squared(x: np.ndarray, y: np.ndarray) -> float:
    design = np.column_stack([np.ones(len(x)), x])
    e = y - design @ np.linalg.lstsq(design, y, rcond=None)[0]
    return 1 - (e @ e) / ((y - y.mean()) @ (y - y.mean()))


def test_assumption_checks_and_predictions_match_numpy(spark):
    rng = np.random.default_rng(3)
    a, b = rng.normal(size=(2, 200))
    c = a + 0.3 * b + 0.1 * rng.normal(size=200)
    y = 1 + 2 * a - c + np.exp(a) * rng.normal(size=200)
    df = spark.createDataFrame([tuple(map(float, r)) for r in zip(a, b, c, y)], "a double, b double, c double, y double")
    fit = ols_fit(df, "y", ["a", "b", "c"])
    got = {(r["test"], r["term"]): (r["statistic"], r["p_value"]) for r in assumption_checks(fit).collect()}
    x = np.column_stack([a, b, c])
    for j, term in enumerate("abc"):
        others = np.delete(x, j, axis=1)
        assert got["collinearity", term][0] == pytest.approx(1 / (1 - _r_squared(others, x[:, j])), rel=1e-8)
        assert got["collinearity", term][1] is None
    design = np.column_stack([np.ones(200), x])
    beta = np.linalg.lstsq(design, y, rcond=None)[0]
    e = y - design @ beta
    assert got["equal_variance", "all"][0] == pytest.approx(200 * _r_squared(x, e * e), rel=1e-8)
    d = e - e.mean()
    skew, kurt = (d ** 3).mean() / (d ** 2).mean() ** 1.5, (d ** 4).mean() / (d ** 2).mean() ** 2
    assert got["normal_errors", "all"][0] == pytest.approx(200 / 6 * (skew ** 2 + (kurt - 3) ** 2 / 4), rel=1e-8)
    new = spark.createDataFrame([(1.0, 2.0, 3.0), (1.0, None, 3.0)], "a double, b double, c double")
    values = [r["p"] for r in fit.predict(new, "p").collect()]
    assert values[0] == pytest.approx(beta @ [1, 1, 2, 3]) and values[1] is None


def test_fits_without_solution_check_and_predict_nothing(spark):
    df = spark.createDataFrame([(float(i), 2.0 * i, 1.0) for i in range(9)], "a double, b double, y double")
    fit = ols_fit(df, "y", ["a", "b"])
    assert assumption_checks(fit).count() == 0
    assert [r["p"] for r in fit.predict(df, "p").collect()] == [None] * 9


def test_logistic_fit_is_at_the_penalised_minimum(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 2)) * [1, 30]  # a heavy column makes full first steps overshoot
    y = (rng.random(400) < 1 / (1 + np.exp(3 - 2 * x[:, 0]))).astype(int)
    df = spark.createDataFrame([(float(u), float(v), int(c)) for (u, v), c in zip(x, y)], "u double, v double, y int")
    coef = logistic_fit(df, "y", ["u", "v"])
    p = 1 / (1 + np.exp(-(coef[0] + x @ coef[1:])))
    assert (p - y).sum() == pytest.approx(0, abs=1e-6)
    assert x.T @ (p - y) + coef[1:] == pytest.approx([0, 0], abs=1e-5)
    got = sorted(r[0] for r in df.select(logistic_probability(["u", "v"], coef)).collect())
    assert got == pytest.approx(sorted(p))
    assert logistic_fit(df.where("y = 0"), "y", ["u", "v"]) is None
    assert logistic_fit(df.where("y > 1"), "y", ["u", "v"]) is None


@pytest.mark.parametrize("min_count, min_share", [(2, 0.0), (1, 0.1), (3, 0.05), (50, 0.0)])
def test_association_rules_match_all_subsets(spark, min_count, min_share):
    rng = np.random.default_rng(8)
    baskets = {f"u{u}": {f"p{i}" for i in range(6) if rng.random() < 0.25 + 0.1 * (u % 3)} for u in range(40)}
    baskets = {u: items for u, items in baskets.items() if items}
    pairs = [(u, i) for u, items in baskets.items() for i in items]
    df = spark.createDataFrame(pairs + pairs[:5], "u string, i string")
    counts = defaultdict(int)
    for items in baskets.values():
        for size in range(1, len(items) + 1):
            for chosen in combinations(sorted(items), size):
                counts[chosen] += 1
    n, want = len(baskets), {}
    for items, both in counts.items():
        if len(items) > 1 and both >= min_count and both >= min_share * n:
            for last in items:
                rest = tuple(i for i in items if i != last)
                if both / counts[rest] >= 0.5:
                    want[rest, last] = (counts[rest], both, both / n, both / counts[rest],
                                        both / counts[rest] / (counts[last,] / n))
    got = {(tuple(r["antecedent"]), r["consequent"]): tuple(r)[2:]
           for r in association_rules(df, "u", "i", min_count, min_share, 0.5).collect()}
    assert got.keys() == want.keys()
    for rule, values in want.items():
        assert got[rule] == pytest.approx(values)


def test_text_forms_match_singular_values(spark):
    docs = {"d1": ["CATS", "RAN", "CATS"], "d2": ["CAT", "RUNNING"], "d3": ["DOGS", "RAN", "DOG"], "d4": []}
    lemmas = {"cats": "cat", "ran": "run", "running": "run", "dogs": "dog", "Dog": "never"}
    stems = {"cats": "cat", "running": "run", "dogs": "dog"}
    arr = spark.createDataFrame(list(docs.items()), "url string, tokens array<string>")
    table = spark.createDataFrame(list(lemmas.items()), "word string, lemma string")
    got = {r["form"]: tuple(r)[1:] for r in filings.compare_text_forms(arr, table).collect()}
    for form, mapping in (("plain", {}), ("lemma", lemmas), ("stem", stems)):
        texts = [[mapping.get(t.lower(), t.lower()) for t in tokens] for tokens in docs.values()]
        terms = sorted({t for text in texts for t in text})
        tf = np.array([[text.count(t) for t in terms] for text in texts], dtype=float)
        weights = tf * (np.log(5 / (1 + (tf > 0).sum(axis=0))) + 1)
        weights[:3] /= np.linalg.norm(weights[:3], axis=1, keepdims=True)
        values = np.linalg.svd(weights, compute_uv=False) ** 2
        changed = sum(t.lower() in mapping for tokens in docs.values() for t in tokens)
        assert got[form] == (len(terms), changed, pytest.approx(values[:2].sum() / values.sum()))
    empty = filings.compare_text_forms(arr.where("url = 'd4'"), table).collect()
    assert [tuple(r) for r in empty] == [(f, 0, 0, None) for f in filings.TEXT_FORMS]


def test_dictionary_forms_come_before_plural_rules(spark):
    tokens = spark.createDataFrame([("GEESE",), ("CARS",), ("CAR",), ("LENS",), ("LEN",)], "token string")
    lemmas = spark.createDataFrame([("geese", "goose"), ("lens", "lens")], "word string, lemma string")
    got = {r["word"]: r["lemma"] for r in filings.lemma_rows(tokens, lemmas).collect()}
    assert got == {"GEESE": "GOOSE", "LENS": "LENS", "CARS": "CAR"}
