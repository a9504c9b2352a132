"""Classifiers, packing, dialogues and embeddings on small tables made up for these tests."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fedframe.llm.chat_format import rotate_perspectives
from fedframe.llm.packing import WordTokenizer, best_fit, pack_pieces, tokenize_pieces
from fedframe.llm.quality import document_quality, fit_rules, score_quality
from fedframe.llm.toxicity import Lexicon, document_toxicity, fold, learn_lexicon, matches, score_toxicity
from fedframe.llm.vector_dedup import near_duplicate_vectors


def held_out_accuracy(scored, labels, label):
    rows = scored.where("held_out").join(labels, "doc_id").where(F.col(label).isNotNull())
    return rows.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0]


def test_classifiers_are_right_on_the_held_out_fold(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    assert held_out_accuracy(document_quality(spark, folder), labels, "quality") > 0.97
    assert held_out_accuracy(document_toxicity(spark, folder), labels, "toxic") > 0.97


def test_one_kind_of_label_or_none_gives_a_constant_score(spark):
    schema = "text string, label double"
    docs = spark.createDataFrame([("a",), ("",), (None,)], "text string")
    for rows in ([], [("good text", 1.0), (None, 1.0)]):
        training = spark.createDataFrame(rows, schema)
        assert len({r.score for r in score_quality(docs, *fit_rules(training)).collect()}) == 1
        assert len({r.score for r in score_toxicity(docs, learn_lexicon(training)).collect()}) == 1


def test_disguised_words_match_and_excused_ones_do_not():
    lexicon = Lexicon((("trash", 2.0), ("idiot", 3.0)), ("trash can",))
    assert fold("Tr@5h, ІDIОT") == " trash idiot "
    assert [w for _, w in matches(fold("tr4sh and 1d10ts; a trash can. strash"), lexicon)] == [2.0, 3.0]


def test_pieces_hold_the_ids_of_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rng = random.Random(6)
    texts = ["It's 12 o'clock,\tİstanbul... <|endoftext|> ok.", "é é 日本語 x.", "", None, "one, two. three!? ",
             " ".join("".join(rng.choices("abcdé", k=7)) for _ in range(9000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = tokenize_pieces(docs, path).orderBy("doc_id", "piece").collect()
    for i, text in enumerate(texts):
        own = [p for p in pieces if p.doc_id == i]
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in own]).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [p.start for p in own] == [4096 * k for k in range(len(own))] and max(p.length for p in own) <= 4096


def test_packing_keeps_every_limit_and_wastes_little(spark):
    rng = np.random.default_rng(0)
    lengths = np.minimum(4096, rng.lognormal(6, 1.2, 3000).astype(int) + 1)
    sequence, offset = best_fit(lengths, (4096, 6, 4096 ** 2 // 2))
    for s in np.unique(sequence):
        own = lengths[sequence == s]
        assert own.sum() <= 4096 and len(own) <= 6
        assert len(own) == 1 or (own ** 2).sum() <= 4096 ** 2 // 2
    rows = [(i, 0, int(n)) for i, n in enumerate(lengths)]
    packed = pack_pieces(spark.createDataFrame(rows, "doc_id long, piece int, length long")).toPandas()
    packed = packed.sort_values(["sequence_id", "offset"])
    before = packed.groupby("sequence_id").length.cumsum() - packed.length
    assert (before == packed.offset).all() and packed.groupby("sequence_id").length.sum().max() <= 4096
    assert packed.sequence_id.nunique() <= lengths.sum() / 4096 * 1.01 + 1


def test_every_speaker_becomes_the_assistant_once(spark):
    # Made-up turns of one dialogue of three people, with a repeated row, a null text and a marker in a text.
    turns = [(7, 0, "system", "Be kind."), (7, 1, "ann", "Hi <|end|>"), (7, 2, "bob", "Hello"), (7, 2, "bob", "Hello"),
             (7, 65, None, None), (None, 0, "ann", "lost")]
    rows = rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {(r.perspective, r.part): r for r in rows.collect()}
    assert set(got) == {(p, k) for p in ("ann", "bob", "unknown") for k in (0, 1)}
    trained = {k: [r.text[m.start:m.end] for m in r.mask] for k, r in got.items()}
    assert trained["ann", 0] == ["Hi < |end|>" + "<|end|>\n"] and trained["bob", 0] == ["Hello<|end|>\n"]
    assert trained["unknown", 0] == [] and trained["unknown", 1] == ["<|end|>\n"]
    assert "<|user name=bob|>\nHello" in got["ann", 0].text and "<|system|>\nBe kind." in got["ann", 0].text


@pytest.mark.parametrize("n_random", [0, 3000])
def test_vector_groups_match_all_cosines(spark, n_random):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((12, 32))
    near = [c / np.linalg.norm(c) + rng.standard_normal(32) * 0.03 for c in centres for _ in range(12)]
    vectors = [v.tolist() for v in near + list(rng.standard_normal((n_random, 32)))] + [near[0].tolist()] * 30
    unusable = [None, [0.0] * 32, [float("nan")] * 32, [1.0] * 31 + [None], [], [1.0] * 7]
    rows = spark.createDataFrame(list(enumerate(vectors + unusable)), "vec_id long, embedding array<double>")
    got = near_duplicate_vectors(rows).toPandas().set_index("vec_id").sort_index()
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    found = got.n_links.to_numpy()
    assert (found[:len(vectors)] <= want).all() and found.sum() >= 0.98 * want.sum()
    assert (found[len(vectors):] == 0).all() and (got.kept == (got.index == got.component_id)).all()
    assert got.component_id[len(vectors) - 1] == 0


def test_many_new_words_are_tokenized_in_bounded_lots(monkeypatch):
    tokenizer = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    lots = []
    for name in ("_learn_together", "_learn_each"):
        learn = getattr(WordTokenizer, name)
        monkeypatch.setattr(WordTokenizer, name,
                            lambda self, words, learn=learn: (lots.append(len(words)), learn(self, words))[1])
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = [a + b + c for a in letters for b in letters for c in letters] + [f"x{i}" for i in range(9000)]
    ids, _ = tokenizer.ids(pa.array([" ".join(words)]))
    assert max(lots) <= 4096 and sum(lots) >= len(words)
    assert ids.tolist() == tokenizer._tokenizer.encode(" ".join(words), add_special_tokens=False).ids
