"""Spelling variants, outlying documents and whitened vectors against plain versions.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farelens.llm import exact_spectrum, outliers, spelling, whitening
from farelens.llm.text_statistics import COUNTS, text_counts, with_text_counts

DOCS = "doc_id long, text string, word string, n_words string, lang string"


def _near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_spelling_groups_equal_a_comparison_of_all_words(spark):
    pick = random.Random(3)
    stems = ["".join(pick.choices("abcdést", k=pick.randint(5, 9))) for _ in range(40)]
    words = Counter({w: pick.choice([5, 7, 30, 160]) for w in stems})
    for w in stems:
        for _ in range(6):
            at = pick.randrange(len(w) + 1)
            words[w[:at] + pick.choice(["", "a", "ß", "é"]) + w[at + pick.randint(0, 1) :]] += pick.choice([1, 5, 6, 40])
    words = {w: n for w, n in words.items() if len(w) >= 6 and n >= 5}
    text = [(w + ("!" if pick.random() < 0.5 else " ")) * n for w, n in words.items()]
    rows = [(k, t.replace("a", "A"), "own", "own", None) for k, t in enumerate(text)] + [(90, None, "own", "own", None), (91, "", None, None, None), (91, "abc abcdef", None, None, None)]
    counted = spelling.word_counts(spark.createDataFrame(rows, DOCS))
    assert {r["word"]: r["n"] for r in counted.collect()} == words
    got = {r["word"]: r for r in spelling.spelling_groups(counted).collect()}
    form, near = {}, {w: [u for u in words if _near(w, u)] for w in words}
    for w, around in near.items():
        best = min(around, key=lambda u: (-words[u], u), default=None)
        form[w] = best if best and words[best] >= 5 * words[w] else None
    assert sum(f is not None for f in form.values()) > 20

    def root(w):
        return w if form[w] is None else root(form[w])

    assert {w: (r["form"], r["root"], r["n_near"], r["form_n"]) for w, r in got.items()} == {
        w: (form[w], root(w), len(near[w]), words.get(form[w])) for w in words}


def test_spelling_groups_follow_chains_and_take_no_words(spark):
    chain = [("aaaaaa", 5), ("aaaaab", 25), ("aaaabb", 125), ("aaabbb", 625), ("aabbbb", 3125), ("zzzzzz", 5)]
    roots = {r["word"]: r["root"] for r in spelling.spelling_groups(spark.createDataFrame(chain, "word string, n long")).collect()}
    assert roots == {w: "zzzzzz" if w == "zzzzzz" else "aabbbb" for w, _ in chain}
    assert spelling.spelling_groups(spelling.word_counts(spark.createDataFrame([], DOCS))).count() == 0


def _plain_counts(text: str | None) -> tuple:
    text = text or ""
    words, seen = re.findall("[^\x20\x09-\x0D]+", text), {}
    for k in range(len(words) - 7):
        seen.setdefault(tuple(words[k : k + 8]), []).append(k)
    repeated = {k + i for places in seen.values() if len(places) > 1 for k in places for i in range(8)}
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_text_counts_equal_plain_counts(spark):
    eight = "a b c d e f g h"
    texts = [None, "", " \n\t", f"{eight} {eight}", f"{eight} i {eight.upper()} {eight} i", "é # ß\nx\nx \nx\n\n\nX", f"{eight}\n" * 3000, eight]
    assert list(zip(*[c.tolist() for c in text_counts(pa.array(texts))])) == [_plain_counts(t) for t in texts]
    # Runs of one text do not repeat those of another, and columns of the same name give way.
    rows = spark.createDataFrame([(k, t, "own", "own", "en") for k, t in enumerate(texts)], DOCS)
    got = with_text_counts(rows, keep=["doc_id", "n_words"])
    assert got.columns == ["doc_id", *COUNTS]
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == {k: _plain_counts(t) for k, t in enumerate(texts)}
    assert with_text_counts(rows.limit(0)).count() == 0


def test_outliers_are_judged_within_their_group(spark):
    draw = np.random.default_rng(5)
    rows = []
    for source, middle, spread, n in (("a", 0, 1, 900), ("b", 50, 5, 600), (None, -50, 1, 400), ("few", 0, 1, 30)):
        x = draw.normal(middle, spread, n)
        rows += [("en", source, float(a), float(a + e), "good", "own") for a, e in zip(x, draw.normal(0, 0.3, n))]
        # Junk, up to a fifth of the source, lies off the line that the two numbers keep to.
        rows += [("en", source, float(middle), float(middle + 8 * spread + 5), "junk", "own")] * (n // 5)
    rows += [("en", "a", None, 1.0, "null", "own"), ("en", "a", float("nan"), 1.0, "null", "own"), (None, None, 1e6, 0.0, "junk", "own")]
    df = spark.createDataFrame(rows, "lang string, source string, x double, y double, kind string, center string")
    marked = outliers.mark_outliers(df, {"x": 0.01, "y": 0.01}, by=["lang", "source"])
    assert marked.columns == [*df.columns, "distance", "outlier"] and marked.count() == len(rows)
    found = {(r["source"], r["kind"]): r["share"] for r in marked.groupBy("source", "kind").agg(F.avg(F.col("outlier").cast("int")).alias("share")).collect()}
    assert {k: v for k, v in found.items() if k[0] != "few"} == {
        ("a", "good"): 0, ("a", "junk"): 1, ("a", "null"): 0, ("b", "good"): 0, ("b", "junk"): 1, (None, "good"): 0, (None, "junk"): 1}


def test_outlier_distance_equals_a_plain_estimate(spark):
    """Without junk, distances are near those from the plain mean and covariance."""
    draw = np.random.default_rng(6)
    points = draw.multivariate_normal([1, 2, 3], [[4, 1, 0], [1, 2, 0.5], [0, 0.5, 1]], 4000)
    df = spark.createDataFrame([("en", *map(float, p)) for p in points], "lang string, x double, y double, z double")
    got = np.array([r["distance"] for r in outliers.mark_outliers(df, {"x": 1e-3, "y": 1e-3, "z": 1e-3}, by=["lang"]).orderBy("x").collect()])
    off = points[np.argsort(points[:, 0])] - points.mean(axis=0)
    plain = np.einsum("ij,jk,ik->i", off, np.linalg.inv(np.cov(points.T)), off)
    assert np.corrcoef(got, plain)[0, 1] > 0.99 and np.median(got / plain) == pytest.approx(1, abs=0.1)


def test_outliers_need_rows_and_take_equal_ones(spark):
    df = spark.createDataFrame([("en", 1.0)] * 300, "lang string, x double")
    assert outliers.mark_outliers(df, {"x": 0.1}, by=["lang"]).where("outlier OR distance > 1e-9").count() == 0
    assert outliers.mark_outliers(df.limit(0), {"x": 0.1}, by=["lang"]).count() == 0
    assert outliers.mark_outliers(df, {"x": 0.1}, by=["lang"], fit_where=F.lit(False)).where("outlier").count() == 0


def test_characteristic_polynomial_and_repeated_roots(spark):
    # Eigenvalues 7, 7, 7, 2, 0 in a turned basis of whole numbers.
    basis = np.array([[1, 1, 1, 1, 0], [1, -1, 0, 0, 0], [1, 1, -2, 0, 0], [1, 1, 1, -3, 0], [0, 0, 0, 0, 1]], dtype=object)
    scale = 12
    matrix = [[sum(int(v) * scale // int(b.dot(b)) * int(b[i]) * int(b[j]) for v, b in zip((7, 7, 2, 7, 0), basis)) for j in range(5)] for i in range(5)]
    polynomial = exact_spectrum.characteristic_polynomial(spark, matrix)
    expected = np.array([1], dtype=object)
    for root in (84, 84, 84, 24, 0):
        expected = np.convolve(expected, np.array([-root, 1], dtype=object))
    assert polynomial == expected.tolist()
    roots, shift = exact_spectrum.largest_roots(polynomial, 5, 276)
    assert [r / 2**shift for r in roots] == [84, 84, 84, 24]
    vectors = exact_spectrum.eigenvectors(matrix, roots, shift)
    assert np.abs(vectors @ vectors.T - np.eye(4)).max() < 1e-14
    assert np.abs(vectors @ np.array(matrix, dtype=float) - np.diag([84, 84, 84, 24]) @ vectors).max() < 1e-12


def test_whitening_equals_a_plain_computation(spark):
    draw = np.random.default_rng(8)
    vectors = draw.normal(size=(300, 6)) * [3, 2, 1.5, 1, 0.5, 0.1]
    rows = [(k, v.tolist(), "own") for k, v in enumerate(vectors)] + [(300, vectors[0].tolist(), "own"), (None, vectors[1].tolist(), "own")]
    bad = [None, [], [1.0, None, 0.0], [float("nan")] + [0.0] * 5, [float("-inf")] + [0.0] * 5]
    df = spark.createDataFrame(rows + [(400 + k, v, "own") for k, v in enumerate(bad)], "vec_id long, embedding array<double>, n string")
    got = whitening.whitened_components(df).toPandas()
    assert len(got) == 4 * 302 and set(got["n"]) == {300} and got["identity_error"].max() < 1e-12
    x = np.floor(256 * vectors).astype(int)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    deviation = ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    for k in range(1, 5):
        part = got[got["component"] == k].set_index("vec_id")
        plain = (x - x.mean(axis=0)) @ axes[:, -k] / np.sqrt(values[-k])
        given = part.loc[range(300), "whitened"].to_numpy()
        assert min(np.abs(given - plain).max(), np.abs(given + plain).max()) < 1e-10
        assert [int(v) for v in part.loc[range(300), "deviation"]] == deviation.tolist()
        assert part["explained"].iloc[0] == pytest.approx(values[-k] / values.sum(), rel=1e-9)


def test_whitening_of_few_equal_and_huge_vectors(spark):
    kind = "vec_id long, embedding array<double>"
    assert whitening.whitened_components(spark.createDataFrame([], kind)).count() == 0
    assert whitening.whitened_components(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], kind)).count() == 0
    two = whitening.whitened_components(spark.createDataFrame([(1, [0.0, 0.0]), (2, [3e9, 4e9])], kind)).collect()
    assert [(r["vec_id"], r["component"], round(abs(r["whitened"]), 9), int(r["deviation"])) for r in two] == [
        (1, 1, 1, 256**2 * 25 * 10**18), (2, 1, 1, 256**2 * 25 * 10**18)]
