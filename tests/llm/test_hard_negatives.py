"""Hard negatives against a plain version that scores all pairs; all vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridform.llm import hard_negatives

KIND = "vec_id long, embedding array<float>, label int, slice int, rank string"


def plain(rows):
    usable = [(i, np.floor(256 * np.array([*v, *[0] * (8 - len(v))], float)).astype(int), label) for i, v, label in rows
              if None not in (i, v, label) and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for anchor, vector, label in usable:
        if anchor % 10:
            continue
        scored = sorted((-int(vector @ v), i, own == label) for i, v, own in usable if i != anchor)
        for positive, i, _ in [s for s in scored if s[2]][:5]:
            window = [s for s in scored if not s[2] and 30 * -positive <= 100 * -s[0] <= 90 * -positive][:10]
            out += [(anchor, i, rank, k, -positive, -score) for rank, (score, k, _) in enumerate(window, 1)]
    return sorted(out)


def mined(spark, rows):
    table = spark.createDataFrame([(*r, 1, "clash") for r in rows], KIND).repartition(3)
    return sorted(map(tuple, hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()))


@pytest.mark.parametrize("spread", [1.0, 0.05])
def test_results_equal_those_of_all_pairs(spark, spread):
    pick = np.random.default_rng(3)
    centres = pick.normal(size=(12, 8))
    vectors = (centres[pick.integers(0, 12, 700)] + spread * pick.normal(size=(700, 8))).astype(np.float32)
    vectors[100:140] = vectors[100]  # ties
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, pick.integers(0, 4, 700)))]
    odd = [(None, [1.0] * 8, 1), (1001, None, 1), (1000, [1.0] * 8, None), (1010, [None] * 8, 1), (1020, [float("nan")] * 8, 1),
           (1030, [float("inf")] * 8, 1), (1040, [1.0, -1.0], 2), (1050, [], 3), (1060, [0.5] * 8, 99)]
    assert mined(spark, rows + odd) == plain(rows + odd)


def test_the_search_of_a_slice_is_exact_and_visits_the_best_cells_first():
    pick = np.random.default_rng(4)
    vectors = np.floor(20 * pick.normal(size=(6000, 10)))
    index = hard_negatives.MultiIndex(np.arange(6000), np.zeros(6000, int), vectors)
    cells = list(index.cells(vectors[5]))
    assert sum(b - a for _, a, b in cells) == 6000 and len(cells) > 4
    assert [c[0] for c in cells] == sorted((c[0] for c in cells), reverse=True)
    scores = index.vectors @ vectors[5]
    assert all(scores[a:b].max() <= bound for bound, a, b in cells)
    (ids, found), = index.best(vectors[5], np.ones(6000, bool), [(-1e9, 1e9)], 7)
    assert found.tolist() == sorted(vectors @ vectors[5], reverse=True)[:7]


def test_a_table_without_rows(spark):
    assert mined(spark, [(1, [1.0], 1)]) == []
    assert hard_negatives.hard_negatives(spark.createDataFrame([], KIND), F.lit(True)).count() == 0
