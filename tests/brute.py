"""Small NumPy versions of the algorithms, for checking the Spark jobs."""

import hashlib

import numpy as np

from tests.compare import duck

CLEAN = ("features IS NOT NULL AND len(features) = 8 AND "
         "list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)))")


def u(*parts):
    h = hashlib.md5("|".join(str(p) for p in ("42",) + parts).encode()).hexdigest()[:13]
    return (int(h, 16) + 0.5) / 2 ** 52


def clients(data_dir, where="TRUE"):
    """client_id → (sample_ids, X, flag, target) ordered by sample_id."""
    rows = duck(data_dir, f"SELECT DISTINCT ON (sample_id) sample_id, client_id, features, flag, target "
                          f"FROM site_samples WHERE {CLEAN} AND ({where}) ORDER BY sample_id")
    out = {}
    for r in rows:
        out.setdefault(r["client_id"], []).append(r)
    return {c: (np.array([r["sample_id"] for r in rs]), np.array([r["features"] for r in rs]),
                np.array([r["flag"] for r in rs], dtype=float),
                np.array([r["target"] if r["target"] is not None else np.nan for r in rs]))
            for c, rs in out.items()}


def kmeans(x, cents, iters):
    cents = cents.copy()
    costs, members = [], None
    for _ in range(iters):
        d = ((x[:, None, :] - cents[None, :, :]) ** 2).sum(-1)
        a = d.argmin(1)
        costs.append(d.min(1).sum())
        members = np.bincount(a, minlength=len(cents))
        for c in range(len(cents)):
            if members[c]:
                cents[c] = x[a == c].mean(0)
    d = ((x[:, None, :] - cents[None, :, :]) ** 2).sum(-1)
    costs.append(d.min(1).sum())
    return cents, members, costs


def gini(pos, n):
    if n == 0:
        return 0.0
    p = pos / n
    return 1 - p * p - (1 - p) * (1 - p)


def best_split(x, y):
    """(rounded cost, f, first row, threshold, cost, n_left) or None; rows in order."""
    n = len(y)
    best = None
    for f in range(x.shape[1]):
        vals = x[:, f]
        uniq, first = np.unique(vals, return_index=True)
        for v, i in zip(uniq, first):
            left = vals <= v
            nl = int(left.sum())
            if nl == n:
                continue
            pl = int((y[left] > 0).sum())
            pos = int((y > 0).sum())
            cost = (nl * gini(pl, nl) + (n - nl) * gini(pos - pl, n - nl)) / n
            cand = (round(cost, 12), f, int(i), float(v), cost, nl)
            if best is None or cand[:3] < best[:3]:
                best = cand
    return best


def grow(x, y, depth=0, node=1, out=None, max_depth=10):
    out = {} if out is None else out
    n, pos = len(y), int((y > 0).sum())
    split = None
    if not (depth >= max_depth or n <= 1 or pos == 0 or pos == n):
        split = best_split(x, y)
    if split is None:
        out[node] = (-1, 0.0, 1.0 if y.sum() >= 0 else -1.0)
        return out
    f, t = split[1], split[3]
    out[node] = (f, t, 0.0)
    left = x[:, f] <= t
    grow(x[left], y[left], depth + 1, 2 * node, out, max_depth)
    grow(x[~left], y[~left], depth + 1, 2 * node + 1, out, max_depth)
    return out


def predict(tree, v):
    node = 1
    while tree[node][0] >= 0:
        f, t, _ = tree[node]
        node = 2 * node if v[f] <= t else 2 * node + 1
    return tree[node][2]


def draws(cid, n, tree):
    return [int(np.floor(u("boot", cid, tree, i) * n)) for i in range(n)]


def adaboost(x, y, rounds=5):
    n = len(y)
    w = np.full(n, 1.0 / n)
    out = []
    for _ in range(rounds):
        best = None
        for f in range(x.shape[1]):
            vals = x[:, f]
            uniq, first = np.unique(vals, return_index=True)
            for v, i in zip(uniq, first):
                h = np.where(vals <= v, 1.0, -1.0)
                err = w[h != y].sum()
                cand = (round(err, 12), f, int(i), float(v), err)
                if best is None or cand[:3] < best[:3]:
                    best = cand
        _, f, _, t, err = best
        if round(err, 12) >= 1:
            return out, True
        alpha = 0.5 * np.log((1 - err) / (err + 1e-10))
        h = np.where(x[:, f] <= t, 1.0, -1.0)
        w = w * np.exp(-alpha * y * h)
        w = w / w.sum()
        out.append((f, t, err, alpha, w.copy()))
    return out, False


def kernel_train(x, y, s, w0, carry=True, batch=100, max_batches=3, eta=0.01, gamma=0.1,
                 stop=None, all_x=None, all_y=None):
    """Snapshots (and hinge losses) of the sequential kernel SVM."""
    w = w0.copy()
    snaps, losses = [], []
    nb = min(max_batches, len(y) // batch)
    for b in range(nb):
        g = np.zeros_like(w)
        for t in range(b * batch, (b + 1) * batch):
            k = np.exp(-gamma * ((s - x[t]) ** 2).sum(1))
            if y[t] * (k @ w) < 1:
                if carry:
                    g -= y[t] * k
                else:
                    w = w + eta * y[t] * k
            if carry:
                w = w - eta * g
        snaps.append(w.copy())
        if stop is not None:
            kk = np.exp(-gamma * ((all_x[:, None, :] - s[None, :, :]) ** 2).sum(-1))
            loss = np.maximum(0, 1 - all_y * (kk @ w)).mean()
            losses.append(loss)
            if loss < stop:
                break
    return snaps, losses


def normal_start(cid, idx):
    return np.array([0.01 * np.sqrt(-2 * np.log(u("init", cid, j))) * np.cos(2 * np.pi * u("init2", cid, j))
                     for j in idx])
