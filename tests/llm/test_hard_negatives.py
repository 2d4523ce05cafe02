import math
import random

import pytest
from pyspark.sql import functions as F

from carelake.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, extra string"


def _made(seed, count=260, width=20):
    """Made-up vectors around a few centres, with ties, repeats, and rows that take no part."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 0.3) for _ in range(width)] for _ in range(4)]
    rows = [(k, [rng.gauss(c, 0.15) for c in centres[k % 4]], rng.choice([k % 4, k % 4, 5]), "x", "y") for k in range(count)]
    rows += [(count + k, rows[k][1], rows[k][2], None, None) for k in range(40)]  # ties
    rows += [rows[3], rows[8], (900, None, 1, None, None), (905, [0.1] * width, None, None, None), (None, [0.1] * width, 1, None, None)]
    rows += [(910, [float("nan")] * width, 1, None, None), (915, [float("inf")] * width, 1, None, None), (920, [None, 0.5], 1, None, None)]
    return [*rows, (925, [], 1, None, None), (930, [0.9, 0.9, 0.9], 2, None, None)]


def _plain(rows):
    vectors = {}
    for i, vector, label, *_ in rows:
        if i is not None and vector is not None and label is not None and all(x is not None and math.isfinite(x) for x in vector):
            import numpy as np

            vectors[i] = ([math.floor(256 * float(np.float32(x))) for x in vector], label)
    score = lambda a, b: sum(x * y for x, y in zip(vectors[a][0], vectors[b][0], strict=False))
    out = []
    for a in (i for i in vectors if i % 5 == 0):
        best = lambda ids: sorted((-score(a, b), b) for b in ids)
        for s, p in best(b for b in vectors if b != a and vectors[b][1] == vectors[a][1])[:5]:
            hard = [(t, n) for t, n in best(b for b in vectors if vectors[b][1] != vectors[a][1]) if 50 * -s <= 100 * -t <= 95 * -s]
            out += [(a, p, rank, n, -s, -t) for rank, (t, n) in enumerate(hard[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2])
def test_equal_to_scoring_all_pairs(spark, seed, monkeypatch):
    made = _made(seed)
    found = hard_negatives.mine(spark.createDataFrame(made, SCHEMA), F.col("vec_id") % 5 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == _plain(made)
    assert len(_plain(made)) > 300


def test_empty_table(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).count() == 0
