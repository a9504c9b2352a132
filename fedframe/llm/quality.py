"""Quality classifier: a sparse ensemble of rules over text statistics.

Shallow trees propose rules: every path from a root to a node is a
conjunction of comparisons.  A logistic regression with an L1 penalty keeps
the few rules that matter and weighs them.  The kept rules are compiled into
one Spark column expression, so scoring a table needs no model object.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fedframe.llm.training import held_out, labelled_texts
from fedframe.session import new_run_dir, read_table, write_table

STATISTICS = ["log_bytes", "log_words", "bytes_per_word", "words_per_line", "capitals", "digits", "stops",
              "shouts", "pipes", "symbols", "brackets", "other_bytes", "distinct_words", "repeated_words",
              "distinct_lines"]
BYTE_CLASSES = {"digits": b"0123456789", "stops": b".,;:?'\"-", "shouts": b"!", "pipes": b"|\t",
                "symbols": b"#$%&*+=@^~_\\", "brackets": b"<>{}[]()/"}
MAX_TRAINING_ROWS = 20_000


@dataclass(frozen=True)
class Rule:
    """``weight`` counts if every (statistic, above, threshold) comparison holds."""

    conditions: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0


def text_statistics(text: str | None) -> list[float]:
    """The values of ``STATISTICS`` for one whole text; a null text is empty."""
    text = text or ""
    raw = text.encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words, lines = text.split(), text.split("\n")
    n_bytes, n_words = max(len(raw), 1), max(len(words), 1)
    shares = {name: counts[list(chars)].sum() / n_bytes for name, chars in BYTE_CLASSES.items()}
    letters = counts[65:91].sum() + counts[97:123].sum()
    repeated = sum(a == b for a, b in zip(words, words[1:]))
    return [math.log1p(len(raw)), math.log1p(len(words)), n_bytes / n_words, n_words / len(lines),
            counts[65:91].sum() / max(letters, 1), shares["digits"], shares["stops"], shares["shouts"],
            shares["pipes"], shares["symbols"], shares["brackets"], counts[128:].sum() / n_bytes,
            len(set(words)) / n_words, repeated / n_words, len(set(lines)) / len(lines)]


def with_statistics(docs: DataFrame, text: Column, name: str = "statistics") -> DataFrame:
    """``docs`` with a struct column of the statistics of ``text``.

    Texts are taken from Arrow's memory one by one, so a task never holds a batch of them twice.
    """
    @F.arrow_udf(", ".join(f"{s} double" for s in STATISTICS))
    def measure(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            values = np.zeros((len(STATISTICS), len(batch)))
            for at, text in enumerate(batch):
                values[:, at] = text_statistics(text.as_py())
            yield pa.StructArray.from_arrays([pa.array(row) for row in values], STATISTICS)
    return docs.withColumn(name, measure(text))


def tree_rules(forest_text: str) -> list[Rule]:
    """The rule of every node below a root, read from a forest's printed trees."""
    rules, path = {}, []
    for line in forest_text.splitlines():
        depth = len(line) - len(line.lstrip())
        found = re.search(r"(?:If|Else) \(feature (\d+) (<=|>) ([-\dEe.]+)\)", line)
        if found:
            path = [step for step in path if step[0] < depth]
            path.append((depth, (STATISTICS[int(found[1])], found[2] == ">", float(found[3]))))
            rules[tuple(sorted({condition for _, condition in path}))] = None
    return [Rule(conditions) for conditions in rules]


def holds(rule: Rule, statistics: str = "statistics") -> Column:
    """A rule as a Spark condition on the statistics struct."""
    tests = [F.col(f"{statistics}.{name}") > value if above else F.col(f"{statistics}.{name}") <= value
             for name, above, value in rule.conditions]
    return reduce(lambda a, b: a & b, tests)


def rule_score(rules: list[Rule], intercept: float, statistics: str = "statistics") -> Column:
    """Probability of the positive label as one column expression."""
    total = sum((F.when(holds(r, statistics), F.lit(r.weight)).otherwise(F.lit(0.0)) for r in rules),
                F.lit(intercept))
    return 1 / (1 + F.exp(-total))


def fit_rules(training: DataFrame, trees: int = 20, depth: int = 4, penalty: float = 0.0005,
              seed: int = 7) -> tuple[list[Rule], float]:
    """Weighted rules and intercept from rows of ``text`` and ``label`` (0.0 or 1.0).

    Labels of one kind only, or none at all, give no rules and an intercept
    that stands for their (smoothed) share.
    """
    spark = training.sparkSession
    measured = with_statistics(training, F.col("text")).select("label", "statistics")
    measured = write_table(measured, new_run_dir(spark, "quality-statistics"))
    vector = array_to_vector(F.array([F.col(f"statistics.{s}") for s in STATISTICS]))
    positive, n = measured.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count("*")).first()
    if positive in (0, n):
        return [], math.log((positive + 1) / (n - positive + 1))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, subsamplingRate=0.7,
                                    featureSubsetStrategy="onethird")
    rules = tree_rules(forest.fit(measured.withColumn("features", vector)).toDebugString)
    if not rules:
        return [], math.log((positive + 1) / (n - positive + 1))
    fired = array_to_vector(F.array([holds(r).cast("double") for r in rules]))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60)
    model = lasso.fit(measured.withColumn("features", fired))
    kept = [Rule(r.conditions, float(w)) for r, w in zip(rules, model.coefficients.toArray()) if w]
    return kept, float(model.intercept)


def score_quality(docs: DataFrame, rules: list[Rule], intercept: float, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that a text is of good quality.

    Null and empty texts are scored by the statistics of an empty text.  Rows
    are scored one by one, so repeated rows score alike; a column of ``docs``
    called ``score`` is replaced.
    """
    measured = with_statistics(docs, F.col(text), "_statistics")
    return measured.withColumn("score", rule_score(rules, intercept, "_statistics")).drop("_statistics")


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document, learned from the labelled ones outside the held-out fold."""
    rules, intercept = fit_rules(labelled_texts(spark, data_dir, "quality", MAX_TRAINING_ROWS))
    scored = score_quality(read_table(spark, data_dir, "documents").select("doc_id", "text"), rules, intercept)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
