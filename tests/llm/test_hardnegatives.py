"""Hard negatives against scores computed for all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlake.llm import hardnegatives


def expected(rows: list[tuple], positives=5, negatives=3) -> set[tuple]:
    usable = [(i, label, [int(np.floor(256 * x)) for x in v]) for i, label, v in rows
              if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    found = set()
    for anchor, label, vector in usable:
        if anchor % 5:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i, l) for i, l, v in usable if i != anchor and len(v) == len(vector))
        for score, positive, _ in [s for s in scores if s[2] == label][:positives]:
            fit = [s for s in scores if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score][:negatives]
            found |= {(anchor, positive, rank + 1, i, -score, -s) for rank, (s, i, _) in enumerate(fit)}
    return found


def clustered(count: int, size: int, seed: int) -> np.ndarray:
    draw = np.random.default_rng(seed)
    return draw.normal(size=(12, size))[draw.integers(12, size=count)] + draw.normal(size=(count, size)) * 0.05


@pytest.mark.parametrize("size", [3, 40])
def test_tree_finds_what_a_scan_finds(size):
    vectors = np.floor(clustered(3000, size, 1) * 256)
    vectors[500:1200] = vectors[7]  # equal vectors have equal scores
    ids, labels = np.random.default_rng(2).permutation(3000), np.arange(3000) % 4
    tree = hardnegatives.CoverTree(ids, labels, vectors)
    order = np.argsort(ids)
    for query in np.floor(clustered(30, size, 3) * 256):
        scores = vectors[order] @ query
        low, high = np.quantile(scores, [0.3, 0.9])
        for wanted in (tree.labels == 1, tree.labels != 1):
            fit = np.flatnonzero(wanted & (scores >= low) & (scores <= high))
            best = fit[np.argsort(-scores[fit], kind="stable")[:9]]
            assert tree.best(query, wanted, low, high, 9, {}) == [(int(scores[i]), int(tree.ids[i])) for i in best]


def test_mined_rows(spark, monkeypatch):
    monkeypatch.setattr(hardnegatives, "TREE_ROWS", 40)
    monkeypatch.setattr(hardnegatives, "BLOCK_ANCHORS", 9)
    vectors = clustered(150, 6, 4).astype(np.float32).tolist()
    rows = [(i, i % 3, v) for i, v in enumerate(vectors)]
    rows += [(200 + i, i % 2, vectors[0]) for i in range(20)]  # repeated vectors
    rows += [(300, None, vectors[1]), (305, 1, None), (310, 1, [None] * 6), (315, 1, [float("nan")] * 6), (320, 1, [float("inf")] + [0.0] * 5)]
    rows += [(400, 1, []), (405, 2, []), (410, 1, [1.0, 2.0]), (411, 1, [1.0, 2.0]), (412, 0, [0.5, 1.5])]
    table = spark.createDataFrame([(*r, "own") for r in rows], "vec_id long, label int, embedding array<float>, tree string")
    got = hardnegatives.mine(table, F.col("vec_id") % 5 == 0)
    assert {tuple(r) for r in got.collect()} == expected(rows)
    assert hardnegatives.mine(table.limit(0), F.col("vec_id") % 5 == 0).collect() == []
