"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each constant is one statement over the input tables registered as views
under their own names.  The tests compare the Spark jobs with them.
``U(text)`` below is the seeded uniform of ``fedframe.functions.seeded``.
"""

from __future__ import annotations


def U(text: str) -> str:
    """The seeded uniform of a '|'-joined key string, in DuckDB."""
    return f"((('0x' || substr(md5({text}), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0"


CLEAN = ("features IS NOT NULL AND len(features) = 8 AND "
         "list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)))")
SAMPLES = f"""s AS (SELECT DISTINCT ON (sample_id) * FROM site_samples),
clean AS (SELECT * FROM s WHERE {CLEAN})"""
REG = "reg AS (SELECT sample_id, client_id, features AS x, target AS y FROM clean WHERE isfinite(target))"
CLS = ("cls AS (SELECT sample_id, client_id, features AS x, flag::DOUBLE AS f, 2.0 * flag - 1.0 AS y "
       "FROM clean WHERE flag IN (0, 1))")


def uniform_w0(key: str = "client_id") -> str:
    u = U(f"'42|init|' || {key} || '|' || j")
    return f"0.2 * {u} - 0.1"


def normal_w0(key: str = "client_id") -> str:
    u1 = U(f"'42|init|' || {key} || '|' || j")
    u2 = U(f"'42|init2|' || {key} || '|' || j")
    return f"0.01 * sqrt(-2.0 * ln({u1})) * cos(2.0 * pi() * {u2})"


def _step(rows: str, start: str, coef: str, scale: str) -> str:
    return f"""WITH {SAMPLES}, {REG}, {CLS},
w0 AS (SELECT client_id, j, {start} AS w
       FROM (SELECT DISTINCT client_id FROM {rows}) c, range(8) t(j)),
wv AS (SELECT client_id, list(w ORDER BY j) AS w FROM w0 GROUP BY client_id),
sc AS (SELECT r.*, list_dot_product(r.x, wv.w) AS s FROM {rows} r JOIN wv USING (client_id)),
g AS (SELECT client_id, j, sum(({coef}) * x[j + 1]) AS g, count(*) AS n
      FROM sc, range(8) t(j) GROUP BY client_id, j)
SELECT g.client_id, g.j::INT AS feature_index, w0.w - {scale} * g.g AS weight, g.n AS n_samples
FROM g JOIN w0 USING (client_id, j)"""


LINREG_STEP = _step("reg", uniform_w0(), "-2.0 * (y - s)", "0.01 / n")
LOGREG_STEP = _step("cls", uniform_w0(), "1.0 / (1.0 + exp(-s)) - f", "0.01 / n")
SVM_STEP = _step("cls", normal_w0(), "CASE WHEN y * s < 1 THEN -y ELSE 0.0 END", "0.01")


def _merged(step: str) -> str:
    return (f"SELECT feature_index, avg(weight) AS weight, count(*) AS n_clients "
            f"FROM ({step}) GROUP BY feature_index")


FED_LINREG = _merged(LINREG_STEP)
FED_LOGREG = _merged(LOGREG_STEP)
FED_LINEAR_SVM = _merged(SVM_STEP)

SAMPLE_VALIDATION = f"""WITH s AS (SELECT DISTINCT ON (sample_id) * FROM site_samples)
SELECT sample_id, client_id,
  CASE WHEN features IS NULL THEN 'null_features' WHEN len(features) <> 8 THEN 'bad_width'
       WHEN NOT list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)))
       THEN 'bad_value' END AS reason,
  coalesce(isfinite(target), false) AS target_ok, coalesce(flag IN (0, 1), false) AS flag_ok
FROM s"""

CLIENT_SUMMARY = f"""WITH s AS (SELECT DISTINCT ON (sample_id) *, coalesce({CLEAN}, false) AS ok FROM site_samples)
SELECT client_id, count(*) AS n_rows, count(*) FILTER (ok) AS n_clean,
  count(*) FILTER (ok AND isfinite(target)) AS n_regression,
  count(*) FILTER (ok AND flag IN (0, 1)) AS n_classed,
  CASE WHEN count(*) FILTER (ok AND flag IN (0, 1)) > 0 THEN
    (count(*) FILTER (ok AND flag = 1))::DOUBLE / count(*) FILTER (ok AND flag IN (0, 1)) END
    AS positive_share
FROM s GROUP BY client_id"""

ASSEMBLE_FEATURES = f"""WITH {SAMPLES},
fam AS (SELECT 'regression' AS family, sample_id, client_id, features, target AS label FROM clean WHERE isfinite(target)
        UNION ALL SELECT 'logistic', sample_id, client_id, features, flag::DOUBLE FROM clean WHERE flag IN (0, 1)
        UNION ALL SELECT 'signed', sample_id, client_id, features, 2.0 * flag - 1.0 FROM clean WHERE flag IN (0, 1))
SELECT family, client_id, (row_number() OVER (PARTITION BY family, client_id ORDER BY sample_id) - 1) AS row_idx,
  sample_id, features, label FROM fam"""

LINEAR_SCORE = f"""WITH {SAMPLES},
wv AS (SELECT client_id, list({uniform_w0()} ORDER BY j) AS w
       FROM (SELECT DISTINCT client_id FROM clean) c, range(8) t(j) GROUP BY client_id),
sc AS (SELECT c.*, list_dot_product(c.features, wv.w) AS score FROM clean c JOIN wv USING (client_id))
SELECT sample_id, client_id, score,
  CASE WHEN isfinite(target) THEN target - score END AS residual,
  CASE WHEN flag IN (0, 1) THEN (2.0 * flag - 1.0) * score END AS margin FROM sc"""

LOGISTIC_SCORE = f"""SELECT sample_id, client_id, 1.0 / (1.0 + exp(-score)) AS probability
FROM ({LINEAR_SCORE})"""

INIT_WEIGHTS = f"""WITH {SAMPLES}, c AS (SELECT DISTINCT client_id FROM clean)
SELECT client_id, m AS model_id, j::BIGINT AS idx, {uniform_w0()} AS weight
FROM c, range(8) t(j), (VALUES ('linreg'), ('logreg')) v(m)
UNION ALL SELECT client_id, 'lsvm', j::BIGINT, {normal_w0()} FROM c, range(8) t(j)
UNION ALL SELECT client_id, 'kernel_svm', j, {normal_w0()}
FROM c, (SELECT support_idx AS j FROM kernel_support)"""

SHUFFLE_ROWS = f"""WITH {SAMPLES}, {CLS},
r AS (SELECT client_id, sample_id, row_number() OVER (PARTITION BY client_id ORDER BY sample_id) - 1 AS row_idx FROM cls)
SELECT client_id, row_idx, sample_id,
  row_number() OVER (PARTITION BY client_id ORDER BY {U("'42|shuffle|' || client_id || '|' || row_idx")}, row_idx) - 1 AS new_idx
FROM r"""

UPDATES = """u AS (SELECT DISTINCT ON (update_seq) update_seq, client_id, lower(trim(model_id)) AS model_id,
    declared_len, weights, n_samples, CASE WHEN weights IS NOT NULL THEN len(weights) END AS dim
  FROM model_updates),
p AS (SELECT *, CASE WHEN weights IS NULL THEN 'null_weights'
    WHEN declared_len < 1 OR declared_len > 10000000 THEN 'bad_length'
    WHEN dim <> declared_len THEN 'truncated'
    WHEN NOT list_bool_and(list_transform(weights, lambda x: x IS NOT NULL AND isfinite(x))) THEN 'bad_value'
    END AS pre FROM u),
e AS (SELECT model_id, arg_min(dim, update_seq) AS elen FROM p WHERE pre IS NULL GROUP BY model_id),
v AS (SELECT p.*, coalesce(pre, CASE WHEN e.elen IS NULL OR dim <> e.elen THEN 'wrong_size' END) AS reason
  FROM p LEFT JOIN e USING (model_id)),
acc AS (SELECT * FROM v WHERE reason IS NULL),
el AS (SELECT model_id, update_seq, n_samples, generate_subscripts(weights, 1) - 1 AS idx,
  unnest(weights) AS x FROM acc),
fedavg AS (SELECT model_id, idx::BIGINT AS idx, avg(x) AS value, count(*) AS n_updates FROM el GROUP BY ALL)"""

VALIDATE_UPDATES = f"""WITH {UPDATES}
SELECT update_seq, client_id, model_id, dim::BIGINT AS dim, reason IS NULL AS accepted, reason FROM v"""

FEDAVG = f"WITH {UPDATES} SELECT * FROM fedavg"

FEDAVG_WEIGHTED = f"""WITH {UPDATES}
SELECT model_id, idx::BIGINT AS idx, sum(n_samples * x) / sum(n_samples) AS value,
  sum(n_samples)::BIGINT AS total_samples, count(*) AS n_updates
FROM el WHERE n_samples >= 1 GROUP BY ALL"""

CENTROID_AVERAGE = f"""WITH {UPDATES}
SELECT (idx // 8)::INT AS cluster_id, (idx % 8)::INT AS feature_index, value, n_updates
FROM fedavg WHERE model_id = 'kmeans'"""

UPDATES_LONG = f"""WITH {UPDATES},
ex AS (SELECT update_seq, client_id, model_id, dim, generate_subscripts(weights, 1) - 1 AS idx,
  unnest(weights) AS value FROM u WHERE len(weights) > 0)
SELECT update_seq, client_id, model_id, dim::BIGINT AS dim, idx::BIGINT AS idx, value FROM ex
UNION ALL SELECT update_seq, client_id, model_id, dim::BIGINT, NULL, NULL FROM u
WHERE weights IS NULL OR len(weights) = 0"""

FEDAVG_RUNNING = f"""WITH {UPDATES},
fd AS (SELECT model_id, arg_min(dim, update_seq) AS fdim FROM acc GROUP BY model_id),
all_el AS (SELECT model_id, update_seq, idx, x FROM el
  UNION ALL SELECT model_id, update_seq, unnest(range(fdim)) AS idx, NULL::DOUBLE AS x
  FROM v JOIN fd USING (model_id) WHERE reason IS NOT NULL),
run AS (SELECT update_seq, idx, avg(x) OVER w AS m, count(x) OVER w AS c FROM all_el
  WINDOW w AS (PARTITION BY model_id, idx ORDER BY update_seq ROWS UNBOUNDED PRECEDING)),
agg AS (SELECT update_seq, max(c) AS n, list(m ORDER BY idx) AS rw FROM run GROUP BY update_seq)
SELECT v.update_seq, v.model_id, v.reason IS NULL AS accepted, coalesce(n, 0)::BIGINT AS n_accepted,
  CASE WHEN n > 0 THEN rw END AS running_weights
FROM v LEFT JOIN agg USING (update_seq)"""

LATEST_CLIENT_MODELS = f"""WITH {UPDATES}
SELECT client_id, model_id, update_seq, weights, n_samples FROM acc
JOIN (SELECT client_id, model_id, max(update_seq) AS update_seq FROM acc GROUP BY client_id, model_id)
  USING (client_id, model_id, update_seq)"""

REQUESTS = f"""r AS (SELECT DISTINCT ON (request_id) request_id, features FROM score_requests WHERE {CLEAN})"""

SCORE_LINEAR_MODEL = f"""WITH {UPDATES}, {REQUESTS},
m AS (SELECT model_id, list(value ORDER BY idx) AS w FROM fedavg GROUP BY model_id)
SELECT request_id,
  list_dot_product(features, (SELECT w FROM m WHERE model_id = 'linreg')) AS linreg_score,
  1.0 / (1.0 + exp(-list_dot_product(features, (SELECT w FROM m WHERE model_id = 'logreg')))) AS logreg_probability,
  CASE WHEN list_dot_product(features, (SELECT w FROM m WHERE model_id = 'lsvm')) >= 0 THEN 1.0
       WHEN list_dot_product(features, (SELECT w FROM m WHERE model_id = 'lsvm')) < 0 THEN -1.0 END AS lsvm_class
FROM r"""

SCORE_KMEANS = f"""WITH {UPDATES}, {REQUESTS},
c AS (SELECT (idx // 8)::INT AS cluster_id, list(value ORDER BY idx) AS cen FROM fedavg
  WHERE model_id = 'kmeans' GROUP BY 1),
d AS (SELECT request_id, cluster_id, list_sum(list_transform(list_zip(features, cen),
  lambda p: (p[1] - p[2]) * (p[1] - p[2]))) AS dd FROM r, c)
SELECT request_id, arg_min(cluster_id, (dd, cluster_id)) AS cluster_id, min(dd) AS sq_distance
FROM d GROUP BY request_id"""

SQD = "list_sum(list_transform(list_zip({a}, {b}), lambda p: (p[1] - p[2]) * (p[1] - p[2])))"

KMEANS_START = f"""{SAMPLES},
r AS (SELECT client_id, sample_id, features,
  row_number() OVER (PARTITION BY client_id ORDER BY sample_id) - 1 AS row_idx FROM clean),
st AS (SELECT client_id, row_idx, features,
  row_number() OVER (PARTITION BY client_id ORDER BY {U("'42|kinit|' || client_id || '|' || row_idx")}, row_idx) - 1
    AS cluster_id, count(*) OVER (PARTITION BY client_id) AS n FROM r),
init AS (SELECT client_id, cluster_id::INT AS cluster_id, row_idx, features AS centroid
  FROM st WHERE cluster_id < 2 AND n >= 2),
c AS (SELECT client_id, first(centroid) FILTER (cluster_id = 0) AS c0,
  first(centroid) FILTER (cluster_id = 1) AS c1 FROM init GROUP BY client_id),
d AS (SELECT r.sample_id, r.client_id, r.features, {SQD.format(a="features", b="c0")} AS d0,
  {SQD.format(a="features", b="c1")} AS d1 FROM r JOIN c USING (client_id)),
asg AS (SELECT sample_id, client_id, features, (CASE WHEN d1 < d0 THEN 1 ELSE 0 END)::INT AS cluster_id,
  least(d0, d1) AS sq_distance FROM d)"""

INIT_CENTROIDS = f"WITH {KMEANS_START} SELECT * FROM init"
KMEANS_ASSIGN = f"WITH {KMEANS_START} SELECT sample_id, client_id, cluster_id, sq_distance FROM asg"
KMEANS_UPDATE = f"""WITH {KMEANS_START},
m AS (SELECT client_id, cluster_id, j, avg(features[j + 1]) AS v FROM asg, range(8) t(j) GROUP BY ALL),
mv AS (SELECT client_id, cluster_id, list(v ORDER BY j) AS cen FROM m GROUP BY ALL),
n AS (SELECT client_id, cluster_id, count(*) AS n_members FROM asg GROUP BY ALL)
SELECT i.client_id, i.cluster_id, coalesce(mv.cen, i.centroid) AS centroid, coalesce(n.n_members, 0) AS n_members
FROM init i LEFT JOIN mv USING (client_id, cluster_id) LEFT JOIN n USING (client_id, cluster_id)"""

STUMP_POOL = """st AS (SELECT DISTINCT ON (update_seq, round) * FROM stump_uploads),
bad AS (SELECT DISTINCT update_seq FROM st
  WHERE NOT (feature_index BETWEEN 0 AND 7 AND isfinite(threshold) AND isfinite(alpha))),
pool AS (SELECT update_seq, client_id, round, feature_index, threshold, alpha FROM st
  WHERE update_seq NOT IN (SELECT update_seq FROM bad))"""

FOREST_POOL = """n AS (SELECT DISTINCT ON (update_seq, tree_id, node_id) * FROM tree_uploads),
chk AS (SELECT n.*, l.node_id IS NOT NULL AS has_l, r.node_id IS NOT NULL AS has_r,
    p.feature_index AS parent_f
  FROM n LEFT JOIN n l ON l.update_seq = n.update_seq AND l.tree_id = n.tree_id AND l.node_id = 2 * n.node_id
  LEFT JOIN n r ON r.update_seq = n.update_seq AND r.tree_id = n.tree_id AND r.node_id = 2 * n.node_id + 1
  LEFT JOIN n p ON p.update_seq = n.update_seq AND p.tree_id = n.tree_id AND p.node_id = n.node_id // 2),
badf AS (SELECT DISTINCT update_seq FROM chk WHERE
  feature_index < -1 OR feature_index > 7
  OR (feature_index >= 0 AND (isnan(threshold) OR NOT has_l OR NOT has_r))
  OR (feature_index = -1 AND prediction NOT IN (-1.0, 1.0))
  OR (node_id <> 1 AND (parent_f IS NULL OR parent_f < 0))),
fpool AS (SELECT update_seq, client_id, tree_id, node_id, feature_index, threshold, prediction FROM n
  WHERE update_seq NOT IN (SELECT update_seq FROM badf))"""

STUMP_UNION = f"WITH {STUMP_POOL} SELECT * FROM pool"
FOREST_UNION = f"WITH {FOREST_POOL} SELECT * FROM fpool"

QUORUM_PREDICT = f"""WITH {STUMP_POOL}, {FOREST_POOL},
f AS (SELECT DISTINCT update_seq FROM fpool),
s AS (SELECT update_seq, count(*) AS k FROM pool GROUP BY update_seq),
sc AS (SELECT update_seq, sum(k) OVER (ORDER BY update_seq) AS c FROM s)
SELECT 'forest' AS pool, (SELECT count(*) FROM f) AS pool_size, 2::BIGINT AS quorum,
  (SELECT update_seq FROM f ORDER BY update_seq LIMIT 1 OFFSET 1) AS met_at_seq
UNION ALL SELECT 'stump', (SELECT coalesce(sum(k), 0) FROM s)::BIGINT, 5::BIGINT,
  (SELECT min(update_seq) FROM sc WHERE c >= 5)"""

POOLED_STUMP_PREDICT = f"""WITH {STUMP_POOL}, {REQUESTS},
sc AS (SELECT request_id, sum(alpha * CASE WHEN features[feature_index + 1] <= threshold THEN 1.0 ELSE -1.0 END)
  AS score FROM r, pool GROUP BY request_id)
SELECT request_id, score, CASE WHEN score >= 0 THEN 1.0 ELSE -1.0 END AS prediction FROM sc
WHERE (SELECT count(*) FROM pool) >= 5"""

SIGNED_ROWS = f"""{SAMPLES}, {CLS},
rows AS (SELECT client_id, sample_id, x AS features, y,
  row_number() OVER (PARTITION BY client_id ORDER BY sample_id) - 1 AS row_idx,
  count(*) OVER (PARTITION BY client_id) AS n FROM cls)"""

MINIBATCH_ASSIGN = f"""WITH {SIGNED_ROWS}
SELECT client_id, row_idx, sample_id, (row_idx // 100)::INT AS batch FROM rows
WHERE row_idx // 100 < least(3, n // 100)"""

RBF_KERNEL_MATRIX = f"""SELECT a.support_idx AS support_i, b.support_idx AS support_j,
  exp(-0.1 * {SQD.format(a="a.features", b="b.features")}) AS k
FROM kernel_support a, kernel_support b"""

KERNEL_MODEL = f"""{UPDATES},
kw AS (SELECT idx AS support_idx, value AS w FROM fedavg WHERE model_id = 'kernel_svm')"""

KERNEL_SCORE = f"""WITH {SIGNED_ROWS}, {KERNEL_MODEL}
SELECT r.sample_id, r.client_id, sum(kw.w * exp(-0.1 * {SQD.format(a="r.features", b="s.features")})) AS score
FROM rows r, kernel_support s JOIN kw USING (support_idx) GROUP BY r.sample_id, r.client_id"""

KERNEL_HINGE_LOSS = f"""WITH {SIGNED_ROWS}, {KERNEL_MODEL},
sc AS (SELECT r.sample_id, r.client_id, any_value(r.y) AS y,
  sum(kw.w * exp(-0.1 * {SQD.format(a="r.features", b="s.features")})) AS f
  FROM rows r, kernel_support s JOIN kw USING (support_idx) GROUP BY r.sample_id, r.client_id)
SELECT client_id, avg(greatest(0.0, 1.0 - y * f)) AS hinge_loss, count(*) AS n_rows FROM sc GROUP BY client_id"""

SCORE_KERNEL_MODEL = f"""WITH {KERNEL_MODEL}, {REQUESTS},
sc AS (SELECT r.request_id, sum(kw.w * exp(-0.1 * {SQD.format(a="r.features", b="s.features")})) AS score
  FROM r, kernel_support s JOIN kw USING (support_idx) GROUP BY r.request_id)
SELECT request_id, score, CASE WHEN score >= 0 THEN 1.0 ELSE -1.0 END AS prediction FROM sc"""

WIDE = """w AS (SELECT DISTINCT ON (record_code) * FROM wide_records),
wl AS (SELECT record_code, target AS label,
  [var_0, var_1, var_2, var_3, var_4, var_5, var_6, var_7, var_8, var_9, var_10, var_11, var_12, var_13, var_14, var_15, var_16, var_17, var_18, var_19, var_20, var_21, var_22, var_23, var_24, var_25, var_26, var_27, var_28, var_29, var_30, var_31, var_32, var_33, var_34, var_35, var_36, var_37, var_38, var_39, var_40, var_41, var_42, var_43, var_44, var_45, var_46, var_47, var_48, var_49, var_50, var_51, var_52, var_53, var_54, var_55, var_56, var_57, var_58, var_59, var_60, var_61, var_62, var_63, var_64, var_65, var_66, var_67, var_68, var_69, var_70, var_71, var_72, var_73, var_74, var_75, var_76, var_77, var_78, var_79, var_80, var_81, var_82, var_83, var_84, var_85, var_86, var_87, var_88, var_89, var_90, var_91, var_92, var_93, var_94, var_95, var_96, var_97, var_98, var_99, var_100, var_101, var_102, var_103, var_104, var_105, var_106, var_107, var_108, var_109, var_110, var_111, var_112, var_113, var_114, var_115, var_116, var_117, var_118, var_119, var_120, var_121, var_122, var_123, var_124, var_125, var_126, var_127, var_128, var_129, var_130, var_131, var_132, var_133, var_134, var_135, var_136, var_137, var_138, var_139, var_140, var_141, var_142, var_143, var_144, var_145, var_146, var_147, var_148, var_149, var_150, var_151, var_152, var_153, var_154, var_155, var_156, var_157, var_158, var_159, var_160, var_161, var_162, var_163, var_164, var_165, var_166, var_167, var_168, var_169, var_170, var_171, var_172, var_173, var_174, var_175, var_176, var_177, var_178, var_179, var_180, var_181, var_182, var_183, var_184, var_185, var_186, var_187, var_188, var_189, var_190, var_191, var_192, var_193, var_194, var_195, var_196, var_197, var_198, var_199]::DOUBLE[] AS features FROM w),
acc AS (SELECT * FROM wl WHERE label IN (0, 1)
  AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x))))"""

LOAD_LABELED_CSV = f"""WITH {WIDE}
SELECT record_code, row_number() OVER (ORDER BY record_code) - 1 AS row_idx, label, features FROM acc"""

SAMPLE_INGEST_STREAM = f"""WITH {SAMPLES}
SELECT sample_id, client_id, features, CASE WHEN isfinite(target) THEN target END AS target,
  CASE WHEN flag IN (0, 1) THEN flag END AS flag, collected_at FROM clean"""
