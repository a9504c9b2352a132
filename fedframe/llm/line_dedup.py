"""Removal of lines that occur again, also with small edits.

A line is the sequence of its words, without case and punctuation.  An edited
word changes at most three of the runs of three words in a line.  So if ``e``
words differ, the ``3 e + 1`` smallest run hashes of two lines have one in
common, and the lines meet under it.  ``MOST_KEYS`` hashes make this sure for
lines of up to 26 words; longer lines that are just similar enough miss each
other about once in 10,000 times.  Lines that meet are compared by their edit
distance in words.  Of every group of linked lines the first occurrence stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fedframe.llm.hashing import (BASE, PLACE_VALUES, SIGNS, SpanHasher, lower_case, mix, segments, signed,
                                  words_of)
from fedframe.llm.linking import linked_groups
from fedframe.session import join_small, new_run_dir, read_table, write_table

#: Words of a line that is more than a title or a link.
LEAST_WORDS = 5
EDIT_SIMILARITY = 0.85
RUN_WORDS = 3
MOST_KEYS = 10
#: Characters of texts, and lines, that are measured together.
CHUNK_CHARS = 1 << 20
CHUNK_LINES = 1 << 20
PARITY_NUMBERS = 4
LINES = "doc_id long, key long, line_no long, line long, traits array<long>, keys array<int>"
#: For regular expressions: characters of scripts without spaces, a word, and what can stand between two words.
ALONE = r"\u0E00-\u0EFF\u1000-\u107F\u1780-\u17FF\u3040-\u9FFF"
MARKS = r"\u3000-\u303F\uFF01-\uFF0F\uFF1A-\uFF20"
WORD = rf"(?:[{ALONE}]|[^\x00-/:-@\[-`{{-\x7F{ALONE}{MARKS}]++)"
GAP = rf"[\x00-\x09\x0B-/:-@\[-`{{-\x7F{MARKS}]*+"


def has_words(text: Column) -> Column:
    """Whether a text has more than white space and signs."""
    return text.rlike(WORD)


def has_long_line(text: Column) -> Column:
    """Whether any line of a text has ``LEAST_WORDS`` words."""
    return text.rlike(f"{WORD}(?:{GAP}{WORD}){{{LEAST_WORDS - 1}}}")


def edits_allowed(longest: np.ndarray) -> np.ndarray:
    """How many words may differ if the longer line has so many words."""
    return np.floor(longest * (1 - EDIT_SIMILARITY)).astype(np.int64)


def run_keys(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest hashes of each line's runs of words, and how many each line has.

    Lines too short to have an edited twin have none.  At most ``CHUNK_LINES`` lines.
    """
    most = np.minimum(RUN_WORDS * edits_allowed(np.floor(sizes / EDIT_SIMILARITY)) + 1, MOST_KEYS)
    most[edits_allowed(np.floor(sizes / EDIT_SIMILARITY)) == 0] = 0
    words, lines = words[np.repeat(most > 0, sizes)], np.repeat(np.arange(len(sizes)), sizes * (most > 0))
    n = max(0, len(words) - RUN_WORDS + 1)
    runs = np.zeros(n, np.uint64)
    for k in range(RUN_WORDS):
        runs += words[k:k + n] * PLACE_VALUES[k]
    whole = lines[:n] == lines[len(lines) - n:]
    runs = np.sort((lines[:n][whole].astype(np.uint64) << np.uint64(32)) | (mix(runs[whole]) >> np.uint64(32)))
    runs = runs[np.concatenate([[True], runs[1:] != runs[:-1]])] if len(runs) else runs
    n_runs = np.bincount((runs >> np.uint64(32)).astype(np.int64), minlength=len(sizes))
    place = np.arange(len(runs)) - np.repeat(np.cumsum(n_runs) - n_runs, n_runs)
    return runs[place < np.repeat(most, n_runs)].astype(np.uint32).view(np.int32), np.minimum(most, n_runs)


def word_parities(words: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """64 bits in each of ``PARITY_NUMBERS`` numbers for every line, of which every word flips one.

    The second, third, ... occurrence of a word in a line flips bits of its own, so repeated
    words do not cancel out.  A replaced word changes at most two bits, an added or missing one
    at most one.  At most ``CHUNK_LINES`` lines.
    """
    line = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    ordered = np.sort((line << np.uint64(44)) | (words >> np.uint64(20)))
    begins = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    occurrence = np.arange(len(words)) - np.repeat(begins, np.diff(begins, append=len(words)))
    place = mix((ordered & np.uint64((1 << 44) - 1)) + occurrence.astype(np.uint64) * BASE)
    bit, number = np.uint64(1) << (place & np.uint64(63)), (place >> np.uint64(6)) % np.uint64(PARITY_NUMBERS)
    return np.stack([np.bitwise_xor.reduceat(bit * (number == k), first) for k in range(PARITY_NUMBERS)], axis=1)


def may_be_near(x: Column, y: Column) -> Column:
    """False only for traits of lines that differ in more words than allowed.

    Lines of n and m words with e edits have at least abs(n - m) added or missing words
    among them, so at most 2 e - abs(n - m) parities differ.
    """
    few = F.floor(F.greatest(x[0], y[0]) * (1 - EDIT_SIMILARITY))
    flips = sum((F.bit_count(x[k].bitwiseXOR(y[k])) for k in range(1, PARITY_NUMBERS + 1)), F.abs(x[0] - y[0]))
    return (F.abs(x[0] - y[0]) <= few) & (flips <= 2 * few)


def line_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first positions of the words in lower-case UTF-8, in order.

    In scripts without spaces every character counts as a word.
    """
    at = np.flatnonzero((data >= 0xE0) & (data < 0xF0))
    at = at[at + 2 < len(data)]
    lead, middle, last = (data[at + k].astype(np.int64) for k in range(3))
    code = ((lead & 15) << 12) | ((middle & 63) << 6) | (last & 63)

    def within(*spans: tuple[int, int]) -> np.ndarray:
        return at[np.any([(code >= low) & (code <= high) for low, high in spans], axis=0)]
    alone = within((0x0E00, 0x0EFF), (0x1000, 0x107F), (0x1780, 0x17FF), (0x3040, 0x9FFF))
    marks = within((0x3000, 0x303F), (0xFF01, 0xFF0F), (0xFF1A, 0xFF20))
    if not len(alone) and not len(marks):
        return words_of(data, SIGNS)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SIGNS[data]
    for k in range(1, 4):
        inside[marks + k] = False
    begins = inside[1:-1] & ~inside[:-2]
    begins[alone] = True
    after = alone[alone + 3 < len(data)] + 3
    begins[after] = inside[after + 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    ends = np.minimum(stops[np.searchsorted(stops, starts, side="right")], np.append(starts[1:], len(data)))
    return SpanHasher(data)(starts, ends), starts


def words_by_line(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of a text in order, and the number of words in each line."""
    data = lower_case(text.encode("utf-8", "replace"))
    at, words, places = 0, [], []
    for part in segments(data, SIGNS):
        found, starts = line_words(part)
        words.append(found)
        places.append(starts + at)
        at += len(part)
    breaks = np.flatnonzero(data == 10)
    line = np.searchsorted(breaks, np.concatenate(places))
    return np.concatenate(words), np.bincount(line, minlength=len(breaks) + 1)


def line_hashes(words: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each line's words in their order."""
    place = (np.arange(len(words)) - np.repeat(first, sizes)).astype(np.uint64)
    return mix(np.add.reduceat(mix(words + place * BASE), first) + sizes.astype(np.uint64))


def _chunks(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """``texts`` in runs of about ``CHUNK_CHARS`` characters, each with the number of its first text."""
    start, size = 0, 0
    for at, text in enumerate(texts, 1):
        size += len(text)
        if size >= CHUNK_CHARS or at == len(texts):
            yield start, texts[start:at]
            start, size = at, 0


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines with words of every text.  Many texts are measured as one, since most are short."""
    for batch in batches:
        for start, texts in _chunks(batch["text"].to_pylist()):
            words, all_sizes = words_by_line("\n".join(texts))
            n_lines = np.array([text.count("\n") + 1 for text in texts])
            all_rows = np.repeat(np.arange(start, start + len(texts)), n_lines)
            all_numbers = np.arange(len(all_sizes)) - np.repeat(np.cumsum(n_lines) - n_lines, n_lines)
            filled = np.flatnonzero(all_sizes)
            ends = np.concatenate([[0], np.cumsum(all_sizes[filled])])
            for at in range(0, len(filled), CHUNK_LINES):
                chosen = filled[at:at + CHUNK_LINES]
                part, sizes = words[ends[at]:ends[at + len(chosen)]], all_sizes[chosen]
                yield _described(batch, all_rows[chosen], all_numbers[chosen], part, sizes)


def _described(batch: pa.RecordBatch, rows: np.ndarray, numbers: np.ndarray, words: np.ndarray,
               sizes: np.ndarray) -> pa.RecordBatch:
    """Some lines as ``LINES``: the rows of ``batch`` and the line numbers where they stand, and their words."""
    first = np.cumsum(sizes) - sizes
    keys, n_keys = run_keys(words, sizes)
    traits = np.concatenate([sizes[:, None], signed(word_parities(words, first, sizes))], axis=1)
    return pa.RecordBatch.from_arrays([
        batch["doc_id"].take(pa.array(rows)), batch["key"].take(pa.array(rows)), pa.array(numbers),
        pa.array(signed(line_hashes(words, first, sizes))),
        pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * traits.shape[1], pa.int32()),
                                 pa.array(traits.ravel())),
        pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n_keys)]), pa.int32()), pa.array(keys)),
    ], ["doc_id", "key", "line_no", "line", "traits", "keys"])


def _spelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each wanted line with one character for each of its words."""
    for batch in batches:
        wanted = []
        for text, numbers in zip(batch["text"], batch["numbers"]):
            lines = text.split("\n")
            wanted += [lines[number] for number in numbers]
        for _, lines in _chunks(wanted):
            words, sizes = words_by_line("\n".join(lines))
            ends = np.cumsum(sizes)
            letters = ((words % np.uint64(0xD000)).astype("<u2") + np.uint16(0x100)).tobytes().decode("utf-16-le")
            yield pd.DataFrame({"line": signed(line_hashes(words, ends - sizes, sizes)),
                                "spelled": [letters[end - size:end] for end, size in zip(ends, sizes)]})


def repeated_lines(texts: DataFrame) -> DataFrame:
    """(key, line_no) of every line occurrence that repeats an earlier one.

    ``texts`` has the columns key, doc_id and text.  Documents follow each other
    by doc_id, those without one last.
    """
    spark = texts.sparkSession
    run = new_run_dir(spark, "lines")
    lines = write_table(texts.select("key", "doc_id", "text").mapInArrow(
        _measured, LINES), f"{run}/lines")
    place = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "key", "line_no")
    kinds = write_table(lines.groupBy("line").agg(
        F.count("*").alias("n"), F.first("traits").alias("traits"), F.first("keys").alias("keys"),
        F.min(place).alias("place")), f"{run}/kinds")
    traits = kinds.where(F.size("keys") > 0).select(F.col("line").alias("node"), F.col("traits").alias("trait"))

    def verify(pairs: DataFrame) -> DataFrame:
        """Pairs of lines of which few words differ."""
        part = new_run_dir(spark, "line-pairs")
        pairs = (pairs.join(traits.toDF("b", "y"), "b").join(traits.toDF("a", "x"), "a")
                 .where(may_be_near(F.col("x"), F.col("y"))).select("a", "b"))
        pairs = write_table(pairs, f"{part}/pairs")
        involved = pairs.select(F.col("a").alias("line")).union(pairs.select("b")).distinct()
        wanted = (kinds.join(involved, "line", "left_semi").select("place.key", "place.line_no")
                  .groupBy("key").agg(F.collect_list("line_no").alias("numbers")))
        spelled = write_table(join_small(texts.select("key", "text"), wanted, "key").select("text", "numbers")
                              .mapInPandas(_spelled, "line long, spelled string").dropDuplicates(["line"]),
                              f"{part}/spelled")
        both = (pairs.join(spelled.select(F.col("line").alias("a"), F.col("spelled").alias("x")), "a")
                .join(spelled.select(F.col("line").alias("b"), F.col("spelled").alias("y")), "b"))
        few = F.floor(F.greatest(F.length("x"), F.length("y")) * (1 - EDIT_SIMILARITY)).cast("int")
        return both.withColumn("few", few).where("levenshtein(x, y, few) >= 0").select("a", "b")

    keyed = kinds.select(F.col("line").alias("node"), F.explode("keys").alias("key"))
    linked = linked_groups(keyed, verify, traits, may_be_near)
    grouped = (kinds.join(linked.withColumnRenamed("node", "line"), "line", "left")
               .where("n > 1 or component is not null")
               .select("line", "place", F.coalesce("component", "line").alias("group")))
    kept = grouped.groupBy("group").agg(F.min("place").alias("kept"))
    return (lines.join(grouped.join(kept, "group").select("line", "kept"), "line")
            .where((F.col("kept.key") != F.col("key")) | (F.col("kept.line_no") != F.col("line_no")))
            .select("key", "line_no"))


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and their number in ``n_removed_lines``.

    Lines too short for small edits go if they have the same words as an earlier
    one; lines without any word always stay.
    Repeated rows (same id and text) count as one document and keep the same
    lines.  Null texts stay null.  All other columns are kept.
    """
    key = F.xxhash64(F.col(doc_id), F.col(text))
    texts = docs.where(F.col(text).isNotNull()).select(
        key.alias("key"), F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    dropped = write_table(repeated_lines(texts).distinct().groupBy("key").agg(F.collect_list("line_no").alias("_drop")),
                          new_run_dir(docs.sparkSession, "repeated-lines"))

    @F.pandas_udf("string")
    def without(lines: pd.Series, numbers: pd.Series) -> pd.Series:
        return pd.Series([t if n is None or t is None else "\n".join(
            line for i, line in enumerate(t.split("\n")) if i not in n)
            for t, n in zip(lines, (None if n is None else set(n) for n in numbers))], dtype="object")
    joined = join_small(docs.withColumn("_key", key), dropped.withColumnRenamed("key", "_key"), "_key", "left")
    return (joined.withColumn(text, without(F.col(text), F.col("_drop")))
            .withColumn("n_removed_lines", F.greatest(F.coalesce(F.size("_drop"), F.lit(0)), F.lit(0)))
            .drop("_key", "_drop"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with every repeated line kept once."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_removed_lines", "text")
