"""Exact methods against plain calculations: periodic runs, spectra, whitening. All rows are made up for the tests."""

import random

import numpy as np
import pytest

from vitalstar.llm.extensions import Extensions
from vitalstar.llm.periodic_runs import collapse_runs, find_runs, runs_report
from vitalstar.llm.spectrum import characteristic_polynomial, principal_components, roots_above
from vitalstar.llm.whitening import whiten


def plain_runs(words, least_words, least_periods):
    n, found = len(words), {}
    for q in range(1, n // least_periods + 1):
        i = 0
        while i + q < n:
            begin = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            if i + q - begin >= max(least_words, least_periods * q):
                found.setdefault((begin, i + q), q)
            i += 1
    return sorted(((b, e - b, q) for (b, e), q in found.items()), key=lambda r: (r[0], r[2]))


def periodic_words(rng, n):
    words = []
    while len(words) < n:
        period = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.randrange(1, 30))]
        words += (period * rng.randrange(2, 12))[:rng.randrange(1, 300)] if rng.random() < .4 else [rng.randrange(60) for _ in range(rng.randrange(40))]
    return words


@pytest.mark.parametrize("least", [(24, 3), (6, 2), (2, 2), (40, 5)])
def test_runs_match_brute_force(least):
    rng = random.Random(5)
    for _ in range(60):
        texts = [periodic_words(rng, rng.randrange(300)) for _ in range(rng.randrange(1, 9))]
        got = find_runs(np.array([x for t in texts for x in t], np.int64), np.array([len(t) for t in texts]), *least)
        assert [tuple(r) for r in got.tolist()] == [(k, *r) for k, t in enumerate(texts) for r in plain_runs(t, *least)]


def test_common_extensions_match_direct_comparison():
    rng = random.Random(6)
    values = np.array([*periodic_words(rng, 2000), 999])
    i, j = np.array([(a, b) for a, b in (rng.sample(range(len(values)), 2) for _ in range(3000))]).T
    want = [next(k for k in range(len(values)) if max(a, b) + k >= len(values) or values[a + k] != values[b + k]) for a, b in zip(i, j, strict=True)]
    assert Extensions(values).common(i, j).tolist() == want


def test_runs_of_odd_texts(docs):
    chant = "row the boat " * 20
    table = docs(None, "", " \n\t", chant, "before " + chant + "after", "Wörter ohne Wiederholung", "a " * 23, "a " * 24).withColumnRenamed("source", "runs")
    rows = {r.doc_id: r for r in collapse_runs(table.union(table.limit(4))).collect()}
    assert [len(rows[k].runs) for k in range(8)] == [0, 0, 0, 1, 1, 0, 0, 1]
    assert tuple(rows[4].runs[0]) == (1, 60, 3) and rows[4].collapsed == "before row the boat after"
    assert [rows[k].collapsed for k in (0, 2, 5, 7)] == ["", "", "Wörter ohne Wiederholung", "a"]
    report = {r.doc_id: r for r in runs_report(table).collect()}
    assert tuple(report[4])[1:6] == (1, 1, 60, 3, 20000) and tuple(report[0])[1:6] == (0, None, None, None, None)
    assert runs_report(table.limit(0)).count() == 0


@pytest.mark.parametrize("case", ["full", "repeated", "blocks", "flat"])
def test_spectrum(spark, case):
    rng = np.random.default_rng(3)
    x = rng.integers(-40, 40, (30, 6))
    if case == "repeated":  # equal columns apart: an eigenvalue that occurs three times
        x = np.vstack([np.diag([5, 5, 5, 9, 2, 1]), -np.diag([5, 5, 5, 9, 2, 1])])
    if case == "blocks":
        x[:15, :3] = x[15:, 3:] = 0
    if case == "flat":
        x[:, 2:] = x[:, :1]
    matrix = x.T @ x
    want = np.linalg.eigvalsh(matrix)[::-1]
    polynomial = characteristic_polynomial(spark, matrix.astype(object))
    np.testing.assert_allclose(np.array(polynomial[::-1], float), np.poly(want), rtol=1e-6, atol=1e-6 * float(max(map(abs, polynomial))))
    assert roots_above(polynomial, int(want[0]) + 1) == 0 and roots_above(polynomial, -1) == 6
    components, values = principal_components(spark, matrix.astype(object), 4)
    k = min(4, int((want > 1e-6).sum()))
    np.testing.assert_allclose([float(v) for v in values], want[:k], rtol=1e-12)
    np.testing.assert_allclose(components @ components.T, np.eye(k), atol=1e-13)
    np.testing.assert_allclose(components @ matrix, components * want[:k, None], atol=1e-11 * want[0])


def test_whitening_of_odd_vectors(spark):
    rng = np.random.default_rng(4)
    good = (rng.normal(size=(200, 5)) @ rng.normal(size=(5, 5))).astype(np.float32).tolist()
    good += good[:3]
    odd = [None, [], [1.0, None, 2.0, 3.0, 4.0], [float("nan")] * 5, [float("inf")] + [0.0] * 4, [1.0, 2.0]]
    table = spark.createDataFrame([(k, v, 7) for k, v in enumerate(good + odd)], "vec_id long, embedding array<float>, component int")
    rows = whiten(table, most=3).collect()
    x = np.floor(64 * np.array(good)).astype(int)
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    want = centred @ vectors[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    assert len(rows) == 3 * len(good) and {r.n for r in rows} == {len(good)}
    got = np.zeros_like(want)
    for r in rows:
        got[r.vec_id, r.component - 1] = r.whitened
        assert int(r.deviation) == sum((len(x) * x[r.vec_id] - x.sum(axis=0)) ** 2).item()
        assert abs(r.explained - values[-r.component] / values.sum()) < 1e-12 and r.identity_error < 1e-12
    np.testing.assert_allclose(np.abs(got), np.abs(want), atol=1e-10)
    for none in (table.limit(0), table.limit(1), spark.createDataFrame([(k, [1.0, 2.0]) for k in range(9)], "vec_id long, embedding array<float>")):
        assert whiten(none).count() == 0
    line = spark.createDataFrame([(k, [float(k), -float(k), 0.0]) for k in range(9)], "vec_id long, embedding array<double>")
    assert {r.component for r in whiten(line).collect()} == {1}  # all variance lies along one component
