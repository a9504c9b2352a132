"""Document operators against brute force, on small tables made up for these tests."""

import hashlib
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_lines_once, keep_one_of_near_duplicates
from fedframe.llm import line_dedup, shingle_join
from fedframe.llm.decontamination import find_leaks
from fedframe.llm.hashing import SEGMENT_BYTES, shingle_set
from fedframe.llm.line_dedup import drop_repeated_lines
from fedframe.llm.linking import linked_groups
from fedframe.llm.repeats import remove_repeats
from fedframe.llm.sharding import assign_shards, document_shards, hilbert_rank
from fedframe.llm.shingle_join import near_duplicate_groups

SCHEMA = "doc_id long, text string, node string, key string, n_shingles int"


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n))


def edited(rng, text, n):
    words = text.split()
    for _ in range(n):
        words[rng.randrange(len(words))] = "Edited"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, short, empty, null and very long texts."""
    rng = random.Random(5)
    base, passage = sentence(rng, 120), sentence(rng, 60)
    rows = [edited(rng, base, k % 9) for k in range(30)] + [base] * 5 + [base.upper()]
    rows += [sentence(rng, 80) + "\n" + passage + "\n" + sentence(rng, 80) for _ in range(12)]
    rows += [None, None, "", " \n\t ", "one two", "one  TWO", "a b c d e", "a b c d e f", "é" * 150, "a" * 700]
    rows += [sentence(rng, 20_000), sentence(rng, 300)]
    return list(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y", 1) for i, t in texts], SCHEMA)


def components(ids, linked):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i, j in product(ids, ids):
        if i < j and linked(i, j):
            a, b = sorted((root(i), root(j)))
            parent[b] = a
    return {i: root(i) for i in ids}


def test_near_duplicate_groups_match_brute_force(docs, texts):
    sets = {}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    groups = components(list(sets), lambda i, j: sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == {i: (len(sets[i]), groups[i]) for i in sets}


def test_removed_repeats_match_brute_force(docs, texts):
    raw = {i: (t or "").encode() for i, t in texts}
    strings = Counter(b[k:k + 200] for b in raw.values() for k in range(len(b) - 199))
    want = {}
    for i, b in raw.items():
        gone = bytearray(len(b))
        for k in range(len(b) - 199):
            if strings[b[k:k + 200]] > 1:
                gone[k:k + 200] = b"\x01" * 200
        kept = bytes(x for x, g in zip(b, gone) if not g)
        want[i] = (len(b), sum(gone), len(re.findall(b"\x01+", bytes(gone))), hashlib.sha256(kept).hexdigest())
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest())
           for r in remove_repeats(docs).collect()}
    assert got == want


def test_repeated_rows_lose_their_text_to_each_other(spark):
    text = sentence(random.Random(1), 60)
    twice = spark.createDataFrame([(1, text), (1, text), (None, "short")], "doc_id long, text string")
    assert sorted((r.n_removed, r.n_bytes) for r in remove_repeats(twice).collect()) == [
        (0, 5), (len(text), len(text)), (len(text), len(text))]


def test_words_of_long_texts_are_not_cut():
    text = (sentence(random.Random(2), 5000) + " ").encode() * (SEGMENT_BYTES // 20_000 + 2)
    assert len(text) > SEGMENT_BYTES
    words = text.split()
    assert len(shingle_set(text)) == len({tuple(words[k:k + 5]) for k in range(len(words) - 4)})


def test_repeated_lines_stay_once(spark):
    rng = random.Random(3)
    line, other = sentence(rng, 40), sentence(rng, 40)
    rows = [(1, f"{line}\nshort line\n{other}"), (2, f"short line\n{line.upper()}!\nend"),
            (3, edited(rng, line, 1) + "\n" + sentence(rng, 30)), (4, None), (5, ""), (6, f"{other}\n{other}")]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, simhash string")
    got = {r.doc_id: r for r in drop_repeated_lines(docs).collect()}
    assert got[1].text == rows[0][1] and got[2].text == "end" and got[6].text == ""
    assert got[4].text is None and got[5].text == "" and got[2].n_removed_lines == 2
    assert "Edited" not in got[3].text and got[3].n_removed_lines == 1
    assert all(r.simhash == "kept" for r in got.values())


def test_short_lines_and_lines_without_spaces_stay_once(spark):
    long = "この文章は何度も現れる長い行であり、空白を一つも含まない。"
    rows = [(1, f"Read more\n\n---\n{long}\n第一章"), (2, f"read more!\n\n---\nread less\n第一章\n第二章"),
            (3, long.replace("長", "短") + "\nไทย"), (4, "ไทย\n" + long[::-1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert got == {1: rows[0][1], 2: "\n---\nread less\n第二章", 3: "ไทย", 4: long[::-1]}


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_repeated_words_do_not_make_lines_look_alike(spark):
    texts = ["ab " * 20 + "the " * 20, "cd " * 20 + "the " * 20, "ab " * 19 + "xy " + "the " * 20]
    ids = pa.array(range(len(texts)), pa.int64())
    batch = pa.RecordBatch.from_arrays([ids, ids, pa.array(texts)], ["doc_id", "key", "text"])
    traits = [t for part in line_dedup._measured(iter([batch])) for t in part["traits"].to_pylist()]
    pairs = spark.createDataFrame([(traits[0], traits[1]), (traits[0], traits[2])], "x array<long>, y array<long>")
    near = pairs.select(line_dedup.may_be_near(F.col("x"), F.col("y")).alias("near")).collect()
    assert [row.near for row in near] == [False, True]


def test_pairs_of_several_shared_keys_are_listed_once(spark):
    keyed = spark.range(12).select(F.col("id").alias("node"), F.explode(F.sequence(F.lit(1), F.lit(6))).alias("key"))
    traits = keyed.select("node", F.array("node").alias("trait")).distinct()
    listed = []

    def verify(pairs):
        listed.append(pairs.collect())
        return pairs.where("a % 4 = b % 4")
    groups = linked_groups(keyed, verify, traits)
    assert {(row.node, row.component) for row in groups.collect()} == {(n, n % 4) for n in range(12)}
    assert all(len(pairs) == len(set(pairs)) for pairs in listed)


def test_edited_lines_match_brute_force(spark):
    rng = random.Random(8)
    lines = []
    for n in [*range(6, 30), *range(30, 101, 5)]:
        words = sentence(rng, n).split()
        lines.append(words)
        for more in (0, 0, 0, 1):
            twin = list(words)
            for at in rng.sample(range(n), int(n * 0.15 + 1e-9) + more):
                twin[at] = sentence(rng, 1) + "x"
            lines.append(twin)
        lines.append(words[:n // 2] + ["added"] + words[n // 2:])

    def near(i, j):
        a, b = lines[i], lines[j]
        few = int(max(len(a), len(b)) * 0.15 + 1e-9)
        return len(set(a) & set(b)) > 2 and abs(len(a) - len(b)) <= few and edit_distance(a, b) <= few
    groups = components(range(len(lines)), near)
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(lines)], "doc_id long, text string")
    gone = {r.doc_id for r in drop_repeated_lines(docs).where("n_removed_lines > 0").collect()}
    assert gone == {i for i in range(len(lines)) if groups[i] != i} and len(gone) > 100


def test_copies_leave_no_scraps(spark):
    rng = random.Random(6)
    first, second = sentence(rng, 30), sentence(rng, 40)
    own = "\n".join(sentence(rng, 3) for _ in range(40))
    rows = [(1, f"A title\n\n{first}\n\n{second}"), (2, f"A title\n\n{first}\n\n{second}"),
            (3, f"Read more\n{second}\n---"), (4, f"{own}\n{first}"), (5, ""), (6, None), (7, "Just a title")]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, n_chars long")
    got = {r.doc_id: r.text for r in keep_lines_once(spark, docs, "").collect()}
    assert got == {i: own if i == 4 else text for i, text in rows if i not in (2, 3)}


def test_rows_loaded_twice_stay_once(spark):
    rng = random.Random(9)
    text, other = sentence(rng, 50), sentence(rng, 50)
    rows = [(1, text), (1, text), (2, text), (3, other), (3, other), (4, None), (4, None), (None, other), (None, other)]
    kept = keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert Counter(map(tuple, kept)) == {(1, text): 1, (3, other): 1, (4, None): 1, (None, other): 2}


def test_leaks_are_found_in_long_documents_only_where_they_are(spark):
    rng = random.Random(4)
    items = [(i, sentence(rng, 15 + 4 * i)) for i in range(12)] + [(98, None), (99, ""), (None, "no id")]
    rows = [(i, f"{sentence(rng, 3000)} {items[i][1].upper()}. {sentence(rng, 50)}") for i in range(12)]
    rows += [(50 + i, sentence(rng, 400)) for i in range(5)] + [(70, None), (71, ""), (72, " ".join(
        items[11][1].split()[:20]))]
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(12)]
    assert all(r.containment == 1.0 for r in found)


@pytest.mark.parametrize("dimensions,bits", [(1, 3), (2, 4), (3, 3)])
def test_the_curve_moves_one_step_at_a_time(dimensions, bits):
    cells = {hilbert_rank(c, bits): c for c in product(range(1 << bits), repeat=dimensions)}
    assert sorted(cells) == list(range(len(cells)))
    assert all(sum(abs(a - b) for a, b in zip(cells[i], cells[i + 1])) == 1 for i in range(len(cells) - 1))


def test_shards_are_even_and_gapless(spark, odd):
    placed = document_shards(spark, odd).collect()
    sizes = Counter(r.shard for r in placed)
    assert set(sizes) == set(range(24)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in placed if r.shard == s) == list(range(n)) for s, n in sizes.items())


def test_few_rows_and_none_can_be_sharded(spark):
    rows = spark.createDataFrame([(1, None), (1, None), (2, "b")], "id long, name string")
    shards = assign_shards(rows, [F.length("name")], [F.col("id")], 5)
    assert sorted(r.slot for r in shards.collect()) == [0, 0, 0]
    assert assign_shards(rows.where("id > 5"), [F.length("name")], [F.col("id")], 5).count() == 0


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.where("doc_id < 0")
    assert near_duplicate_groups(none).count() == 0
    assert remove_repeats(none).count() == 0
    assert drop_repeated_lines(none).count() == 0
    assert find_leaks(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_sets_that_share_enough_are_never_ruled_out(spark):
    """Sets that share exactly three quarters of their union pass, and sets far from it do not."""
    rng = np.random.default_rng(5)
    rows, linked = [], []
    for common in (3, 30, 300, 3000):
        for share in (0.75, 0.5):
            own = round(common * (1 / share - 1))
            every = np.unique(rng.integers(0, 1 << 63, common + own).astype(np.uint64))
            for cut in (0, own // 2, own):
                a, b = every[:common + cut], np.concatenate([every[:common], every[common + cut:]])
                trait = lambda s: np.concatenate([shingle_join.sketch(shingle_join.first_shingles(s)),
                                                  shingle_join.parities(s), [len(s)]]).tolist()
                rows.append((len(rows), trait(a), trait(b)))
                linked.append((common, share))
    table = spark.createDataFrame(rows, "i int, a array<long>, b array<long>")
    passed = {r.i for r in table.where(shingle_join.may_overlap(F.col("a"), F.col("b"), 75)).collect()}
    assert all(i in passed for i, (_, share) in enumerate(linked) if share == 0.75)
    assert not any(i in passed for i, (common, share) in enumerate(linked) if share == 0.5 and common >= 30)
