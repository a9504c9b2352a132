import numpy as np
import pytest
from fedframe.plans import pool_jobs as pj
from fedframe.plans import reference_sql as ref
from tests import brute
from tests.compare import assert_same, duck

CASES = [
    ("forest_union", ref.FOREST_UNION, ["update_seq", "tree_id", "node_id"]),
    ("stump_union", ref.STUMP_UNION, ["update_seq", "round"]),
    ("quorum_predict", ref.QUORUM_PREDICT, ["pool"]),
    ("pooled_stump_predict", ref.POOLED_STUMP_PREDICT, ["request_id"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql, key):
    assert_same(getattr(pj, name)(spark, sf001), sf001, sql, key)


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, odd, name, sql, key):
    assert_same(getattr(pj, name)(spark, odd), odd, sql, key)


def test_pooled_forest_matches_brute_force(spark, sf001):
    pool = duck(sf001, f"WITH {ref.FOREST_POOL} SELECT * FROM fpool")
    forest = {}
    for r in pool:
        forest.setdefault((r["update_seq"], r["tree_id"]), {})[r["node_id"]] = (
            r["feature_index"], r["threshold"], r["prediction"])
    reqs = duck(sf001, f"WITH {ref.REQUESTS} SELECT * FROM r")
    got = {r.request_id: r for r in pj.pooled_forest_predict(spark, sf001).collect()}
    assert len(got) == len(reqs)
    for q in reqs:
        pos = sum(brute.predict(t, q["features"]) > 0 for t in forest.values())
        neg = len(forest) - pos
        assert (got[q["request_id"]].votes_pos, got[q["request_id"]].votes_neg) == (pos, neg)
        assert got[q["request_id"]].prediction == (1.0 if pos > neg else -1.0)
