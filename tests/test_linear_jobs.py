import pytest

from fedframe.plans import linear_jobs as lj
from fedframe.plans import reference_sql as ref
from tests.compare import assert_same

CASES = [
    ("fed_linreg", ref.FED_LINREG, ["feature_index"]),
    ("fed_logreg", ref.FED_LOGREG, ["feature_index"]),
    ("fed_linear_svm", ref.FED_LINEAR_SVM, ["feature_index"]),
    ("linreg_step", ref.LINREG_STEP, ["client_id", "feature_index"]),
    ("logreg_step", ref.LOGREG_STEP, ["client_id", "feature_index"]),
    ("svm_step", ref.SVM_STEP, ["client_id", "feature_index"]),
    ("sample_validation", ref.SAMPLE_VALIDATION, ["sample_id"]),
    ("client_summary", ref.CLIENT_SUMMARY, ["client_id"]),
    ("assemble_features", ref.ASSEMBLE_FEATURES, ["family", "client_id", "row_idx"]),
    ("linear_score", ref.LINEAR_SCORE, ["sample_id"]),
    ("logistic_score", ref.LOGISTIC_SCORE, ["sample_id"]),
    ("init_weights", ref.INIT_WEIGHTS, ["client_id", "model_id", "idx"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql, key):
    assert_same(getattr(lj, name)(spark, sf001), sf001, sql, key)


@pytest.mark.parametrize("name,sql,key", CASES[:6], ids=[c[0] for c in CASES[:6]])
def test_odd_rows(spark, odd, name, sql, key):
    assert_same(getattr(lj, name)(spark, odd), odd, sql, key)


def test_holdout_regression_error(spark, sf001):
    from tests.compare import duck
    pred = {r.sample_id: r.prediction for r in lj.fed_regression_holdout(spark, sf001).collect()}
    truth = duck(sf001, f"WITH {ref.SAMPLES} SELECT sample_id, target FROM clean "
                        "WHERE isfinite(target) AND sample_id % 5 = 0")
    assert len(pred) == len(truth)
    mse = sum((pred[t["sample_id"]] - t["target"]) ** 2 for t in truth) / len(truth)
    assert mse ** 0.5 <= 0.75


def test_holdout_classifier_accuracy(spark, sf001):
    from tests.compare import duck
    pred = {r.sample_id: r.prediction for r in lj.fed_classifier_holdout(spark, sf001).collect()}
    truth = duck(sf001, f"WITH {ref.SAMPLES} SELECT sample_id, flag FROM clean "
                        "WHERE flag IN (0, 1) AND sample_id % 5 = 0")
    assert len(pred) == len(truth)
    acc = sum(pred[t["sample_id"]] == t["flag"] for t in truth) / len(truth)
    assert acc >= 0.85
