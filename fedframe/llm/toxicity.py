"""Toxicity: a weighted lexicon of word stems, learned from labelled texts.

Texts are folded first, so that look-alike letters and digits written for
letters do not hide a word.  One Aho-Corasick automaton finds all stems in a
single pass over a text; a stem counts at the start of a word, and not inside
one of the exception phrases.  The weight found is set against the length of
the text and turned into a probability.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fedframe.llm.training import held_out, labelled_texts
from fedframe.session import new_run_dir, read_table, write_table

#: Digits and signs written for letters.
SIGNS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}
#: Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = {"а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s",
              "к": "k", "м": "m", "т": "t", "в": "b", "н": "h", "α": "a", "ο": "o", "ε": "e", "ι": "i", "κ": "k",
              "ν": "v", "ρ": "p", "τ": "t", "υ": "u", "χ": "x"}
STEM_LENGTHS = range(3, 11)
MAX_TRAINING_ROWS = 20_000
MAX_STEMS = 5_000
USUAL_WORDS = 100
MOST_PER_TEXT = 5
LEAST_WEIGHT = 1.5


class _Folding(dict):
    """Translation table filled as characters turn up: one letter, or a space."""

    def __missing__(self, code: int) -> str:
        char = chr(code).lower()
        char = LOOKALIKES.get(char, SIGNS.get(char, char))
        base = unicodedata.normalize("NFKD", char)[:1].lower()
        if unicodedata.category(chr(code)) in ("Mn", "Cf"):
            folded = ""
        else:
            folded = base if base.isalnum() else " "
        self[code] = folded
        return folded


_FOLDING = _Folding()


def fold(text: str | None) -> str:
    """Lower case, look-alikes and digits resolved to letters, one space around every word."""
    return " " + " ".join((text or "").translate(_FOLDING).split()) + " "


@dataclass(frozen=True)
class Lexicon:
    """Stems with weights, phrases that excuse a stem, and the final logistic curve."""

    stems: tuple[tuple[str, float], ...]
    exceptions: tuple[str, ...] = ()
    slope: float = 1.0
    intercept: float = 0.0


@lru_cache(maxsize=4)
def _automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for stem, weight in lexicon.stems:
        found.add_word(" " + stem, (len(stem), weight))
    for phrase in lexicon.exceptions:
        found.add_word(" " + phrase + " ", (len(phrase), None))
    found.make_automaton()
    return found


def matches(folded: str, lexicon: Lexicon) -> list[tuple[int, float]]:
    """Word starts and weights of the stems found, excused ones left out.

    Where several stems fit one word, the longest counts.
    """
    words: dict[int, tuple[int, float]] = {}
    excused = []
    for end, (length, weight) in _automaton(lexicon).iter(folded):
        if weight is None:
            excused.append((end - length, end))
        elif length >= words.get(start := end - length + 1, (0, 0.0))[0]:
            words[start] = (length, weight)
    return [(at, weight) for at, (_, weight) in sorted(words.items())
            if not any(a <= at < b for a, b in excused)]


def toxic_density(text: str | None, lexicon: Lexicon) -> float:
    """Weight of the stems found, against the number of words."""
    if not lexicon.stems:
        return 0.0
    folded = fold(text)
    total = sum(weight for _, weight in matches(folded, lexicon))
    return math.log1p(100 * total / (folded.count(" ") + USUAL_WORDS)) if total else 0.0


def with_density(docs: DataFrame, text: Column, lexicon: Lexicon, name: str) -> DataFrame:
    """``docs`` with the density of toxic stems in ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf("double")
    def density(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([toxic_density(t, shared.value) for t in batch], dtype="float64")
    return docs.withColumn(name, density(text))


def _stems_of(text: str | None) -> Counter:
    """How many words of a text begin with each stem, counted up to ``MOST_PER_TEXT``."""
    stems = Counter()
    for word, times in Counter(fold(text).split()).items():
        for k in STEM_LENGTHS:
            if k > len(word):
                break
            stems[word[:k]] += times
    return Counter({s: min(n, MOST_PER_TEXT) for s, n in stems.items()})


def _label_counts(training: DataFrame, features: Callable[[str | None], Counter]) -> DataFrame:
    """Texts of each label with a feature, and its occurrences in them; summed per batch first."""
    columns = ["toxic", "clean", "toxic_hits", "clean_hits"]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums: dict[str, list[int]] = {}
            for text, label in zip(batch["text"], batch["label"]):
                at = 0 if label else 1
                for feature, hits in features(text).items():
                    row = sums.setdefault(feature, [0, 0, 0, 0])
                    row[at] += 1
                    row[at + 2] += hits
            yield pd.DataFrame(sums.values(), columns=columns, dtype="int64").assign(feature=list(sums))
    return (training.mapInPandas(count, ", ".join(f"{c} long" for c in columns) + ", feature string")
            .groupBy("feature").agg(*[F.sum(c).alias(c) for c in columns]))


def _divergence(part: Column, whole: Column, base: float) -> Column:
    """How much better its own share explains ``part`` of ``whole`` than the share ``base``."""
    share = part / whole
    rest = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - base))).otherwise(F.lit(0.0))
    return F.when(share > base, whole * (share * F.log(share / base) + rest)).otherwise(F.lit(0.0))


def _telling_stems(stems: DataFrame, n_toxic: float, n: int) -> DataFrame:
    """Stems found in more toxic texts than chance explains, with their weights.

    A stem that occurs in ``k`` texts is compared with all others that occur in
    ``k`` texts: even the luckiest of them should not reach its share of toxic
    texts (Chernoff's bound times their number stays below ``e ** -5``).  The
    weight is the logarithm of how many times as often a toxic text uses it.
    """
    stems = stems.withColumn("total", F.col("toxic") + F.col("clean"))
    rivals = stems.groupBy("total").agg(F.count("*").alias("rivals"))
    base = n_toxic / n
    weight = F.log((F.col("toxic_hits") + 0.5) / n_toxic) - F.log((F.col("clean_hits") + 0.5) / (n - n_toxic))
    return (stems.join(rivals, "total")
            .where(_divergence(F.col("toxic"), F.col("total"), base) - F.log("rivals") > 5)
            .select("feature", weight.alias("weight"),
                    _divergence(F.col("toxic_hits"), F.col("toxic_hits") + F.col("clean_hits"), base)
                    .alias("evidence"))
            .where(F.col("weight") > LEAST_WEIGHT))


def learn_lexicon(training: DataFrame) -> Lexicon:
    """A lexicon from rows of ``text`` and ``label`` (1.0 toxic, 0.0 not).

    Of stems that begin alike the one with the most evidence is kept, and the
    longest of equals.  Phrases around a stem that occur in clean texts only
    become exceptions.  Without toxic or without clean texts the lexicon is
    empty and every text gets the smoothed share of toxic labels.
    """
    spark = training.sparkSession
    training = write_table(training.select("text", "label"), new_run_dir(spark, "toxicity-training"))
    toxic, n = training.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count("*")).first()
    empty = Lexicon((), intercept=math.log((toxic + 1) / (n - toxic + 1)))
    if toxic in (0, n):
        return empty
    stems = write_table(_label_counts(training, _stems_of), new_run_dir(spark, "toxicity-stems"))
    best = (_telling_stems(stems, toxic, n)
            .orderBy(F.desc("evidence"), F.desc(F.length("feature")), "feature").limit(MAX_STEMS).collect())
    kept: dict[str, float] = {}
    for row in best:
        if not any(row["feature"].startswith(k) or k.startswith(row["feature"]) for k in kept):
            kept[row["feature"]] = row["weight"]
    if not kept:
        return empty
    lexicon = Lexicon(tuple(sorted(kept.items())))
    return _calibrated(training, Lexicon(lexicon.stems, learn_exceptions(training, lexicon)))


def learn_exceptions(training: DataFrame, lexicon: Lexicon, least: int = 3) -> tuple[str, ...]:
    """Two-word phrases with a stem that occur in clean texts only, ``least`` times or more."""
    def phrases(text: str | None) -> Counter:
        folded, found = fold(text), set()
        for at, _ in matches(folded, lexicon):
            before, after = folded[:at].split(" ")[-2:-1], folded[at:at + 200].split(" ")[:2]
            found |= {" ".join(before + after[:1]), " ".join(after)} if len(after) > 1 else set()
        return Counter(found)
    rows = (_label_counts(training, phrases).where((F.col("toxic") == 0) & (F.col("clean") >= least))
            .orderBy(F.desc("clean"), "feature").limit(MAX_STEMS).collect())
    return tuple(r["feature"].strip() for r in rows)


def _calibrated(training: DataFrame, lexicon: Lexicon) -> Lexicon:
    rows = with_density(training, F.col("text"), lexicon, "density").withColumn(
        "features", array_to_vector(F.array("density")))
    curve = LogisticRegression(regParam=1e-4, maxIter=50).fit(rows.select("label", "features"))
    return Lexicon(lexicon.stems, lexicon.exceptions, float(curve.coefficients[0]), float(curve.intercept))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that a text is toxic.

    Null and empty texts hold no stem and get the lowest score.  A column of
    ``docs`` called ``score`` is replaced.
    """
    measured = with_density(docs, F.col(text), lexicon, "_density")
    total = lexicon.intercept + lexicon.slope * F.col("_density")
    return measured.withColumn("score", 1 / (1 + F.exp(-total))).drop("_density")


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones outside the held-out fold."""
    lexicon = learn_lexicon(labelled_texts(spark, data_dir, "toxic", MAX_TRAINING_ROWS))
    scored = score_toxicity(read_table(spark, data_dir, "documents").select("doc_id", "text"), lexicon)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
