import numpy as np
import pandas as pd

from fedframe.operators import  votes
from fedframe.plans import tree_jobs as tj
from fedframe.plans.reference_sql import REQUESTS
from tests import brute
from tests.compare import duck


def _signed(data_dir):
    return {c: (s, x, 2 * f - 1) for c, (s, x, f, _) in
            brute.clients(data_dir, "flag IN (0, 1)").items()}


def test_gini_and_best_split(spark, sf001):
    data = _signed(sf001)
    g = {r.client_id: r for r in tj.gini_impurity(spark, sf001).collect()}
    b = {r.client_id: r for r in tj.best_split(spark, sf001).collect()}
    for cid, (_, x, y) in data.items():
        assert g[cid].n_rows == len(y) and g[cid].n_pos == int((y > 0).sum())
        assert abs(g[cid].gini - brute.gini((y > 0).sum(), len(y))) < 1e-12
        want = brute.best_split(x, y)
        if want is None:
            assert cid not in b
            continue
        got = b[cid]
        assert (got.feature_index, got.threshold, got.n_left) == (want[1], want[3], want[5])
        assert abs(got.weighted_gini - want[4]) < 1e-12


def test_tree_fit_and_predict(spark, odd):
    data = _signed(odd)
    nodes = {}
    for r in tj.tree_fit(spark, odd).collect():
        nodes.setdefault(r.client_id, {})[r.node_id] = (r.feature_index, r.threshold, r.prediction)
    preds = {r.sample_id: r.prediction for r in tj.tree_predict(spark, odd).collect()}
    for cid, (sids, x, y) in data.items():
        want = brute.grow(x, y)
        assert nodes[cid] == want
        for s, v in zip(sids, x):
            assert preds[s] == brute.predict(want, v)


def test_forest_fit_and_vote(spark, odd):
    data = _signed(odd)
    got = {}
    for r in tj.forest_fit(spark, odd).collect():
        got.setdefault((r.client_id, r.tree_id), {})[r.node_id] = (r.feature_index, r.threshold, r.prediction)
    votes = {r.sample_id: r for r in tj.forest_vote(spark, odd).collect()}
    for cid, (sids, x, y) in data.items():
        forest = []
        for t in range(5):
            idx = brute.draws(cid, len(y), t)
            want = brute.grow(x[idx], y[idx])
            assert got[(cid, t)] == want
            forest.append(want)
        for s, v in zip(sids, x):
            pos = sum(brute.predict(tr, v) > 0 for tr in forest)
            assert votes[s].votes_pos == pos
            assert votes[s].prediction == (1.0 if pos >= 3 else -1.0)


def test_bootstrap_counts_sum_to_n(spark, sf001):
    b = tj.bootstrap_sample(spark, sf001)
    sums = {(r.client_id, r.tree_id): r.s for r in b.groupBy("client_id", "tree_id")
            .agg({"multiplicity": "sum"}).withColumnRenamed("sum(multiplicity)", "s").collect()}
    data = _signed(sf001)
    for cid, (_, x, _) in data.items():
        for t in range(5):
            assert sums[(cid, t)] == len(x)


def test_ranged_sums_choose_the_same_splits(spark, sf001):
    rows = tj._signed(spark, sf001)
    assert sorted(tj._root_splits(rows).collect()) == sorted(tj._root_splits(rows, range_rows=10).collect())


def test_threshold_split_keeps_row_order(spark, sf001):
    got = {r.sample_id: (r.node_id, r.side_idx) for r in tj.threshold_split(spark, sf001).collect()}
    want = {}
    for sids, x, _ in _signed(sf001).values():
        for node, side in ((2, x[:, 2] <= 0.0), (3, x[:, 2] > 0.0)):
            want.update({s: (node, i) for i, s in enumerate(sids[side])})
    assert got == want


def test_split_candidates_lie_near_their_quantiles(spark, sf001):
    got = {(r.client_id, r.feature_index, r.q): r.threshold for r in tj.approx_split_candidates(spark, sf001).collect()}
    data = brute.clients(sf001)
    assert len(got) == 31 * 8 * len(data)
    for (cid, f, q), threshold in got.items():
        x = np.sort(data[cid][1][:, f])
        assert threshold in x
        low, high = np.searchsorted(x, threshold, "left"), np.searchsorted(x, threshold, "right")
        assert low - 1 <= q / 32 * len(x) <= high + 1


def _forest(data, cid, quantized=None):
    """The five bootstrap trees of one client, by brute force."""
    _, x, y = data[cid]
    x = x if quantized is None else quantized
    return [brute.grow(x[idx], y[idx]) for idx in (brute.draws(cid, len(y), t) for t in range(5))]


def test_fed_forest_pools_all_votes(spark, odd):
    data = _signed(odd)
    pool = [tree for cid in data for tree in _forest(data, cid)]
    requests = duck(odd, f"WITH {REQUESTS} SELECT * FROM r")
    got = {r.request_id: r for r in tj.fed_forest(spark, odd).collect()}
    assert len(got) == len(requests) > 0
    for q in requests:
        pos = sum(brute.predict(tree, q["features"]) > 0 for tree in pool)
        r = got[q["request_id"]]
        assert (r.votes_pos, r.votes_neg) == (pos, len(pool) - pos)
        assert r.prediction == (1.0 if 2 * pos > len(pool) else -1.0)


def test_large_sites_are_split_down_to_nodes_that_one_task_holds(spark, tmp_path):
    rng = np.random.default_rng(5)
    data = {c: (np.round(rng.standard_normal((n, 8)), 1), np.where(rng.random(n) < 0.4, 1.0, -1.0))
            for c, n in ((1, 150), (2, 30), (3, 1))}
    rows = spark.createDataFrame([(c, i, v.tolist(), float(s)) for c, (x, y) in data.items()
                                  for i, (v, s) in enumerate(zip(x, y))],
                                 "client_id long, row_idx long, features array<double>, y double")
    grown = {}
    for r in tj._grow(rows, str(tmp_path / "trees"), tj._single_tree_rows, task_rows=40).collect():
        grown.setdefault(r.client_id, {})[r.node_id] = (r.feature_index, r.threshold, r.prediction)
    assert grown == {c: brute.grow(x, y) for c, (x, y) in data.items()}
