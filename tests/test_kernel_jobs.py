import numpy as np
import pytest
from tests import brute
from tests.compare import duck


def _setup(data_dir):
    data = {c: (s, x, 2 * f - 1) for c, (s, x, f, _) in brute.clients(data_dir, "flag IN (0, 1)").items()}
    sup = duck(data_dir, "SELECT support_idx, features FROM kernel_support ORDER BY support_idx")
    idx = [r["support_idx"] for r in sup]
    s = np.array([r["features"] for r in sup])
    return data, idx, s


def test_large_models_meet_rows_by_a_shuffle(spark, monkeypatch):
    from fedframe.operators import blocks
    monkeypatch.setattr(blocks, "is_small", lambda df: False)
    rows = spark.range(50).selectExpr("id", "id % 3 as same")
    model = blocks.in_blocks(spark.range(10).withColumnRenamed("id", "idx"), "idx", 4)
    pairs = blocks.pair_with_blocks(rows, model)
    assert sorted((r.id, r.idx) for r in pairs.collect()) == [(i, j) for i in range(50) for j in range(10)]
