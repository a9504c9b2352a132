"""Best-fit packing of tokenized documents into training sequences.

Documents longer than a sequence are cut into pieces.  Pieces are packed by
vector best fit: a sequence has a capacity for tokens, for pieces and for
attention cost (the sum of squared lengths), and a piece goes where it fits
under all three and leaves the least behind.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fedframe.session import new_run_dir, read_table, write_table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
PIECES_PER_GROUP = 16_384
KNOWN_WORDS = 200_000
SLICE_BYTES = 1 << 22
#: Words that the tokenizer gets at once; it takes hundreds of bytes for each.
LEARNED_WORDS = 1 << 12
STOPS = (".", ",")


class WordTokenizer:
    """Ids of whole texts by a tokenizer whose tokens never span white space.

    Words repeat, so each distinct word is tokenized once and remembered.  Beyond
    ``KNOWN_WORDS`` words a new memory is begun, which takes over those words of the
    last one that come up again; rare words are forgotten with it.  Words of letters only
    are tokenized together as one text, whose ids fall apart into words where a
    token ends a word (``</w>``), and a stop after such a word is a token of its own.  All
    others are tokenized one by one.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        vocabulary = self._tokenizer.get_vocab()
        self._ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _learn_each(self, words: list[str]) -> None:
        encoded = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        self._known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(words, encoded))

    def _learn_together(self, words: list[str]) -> None:
        joined = self._tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)
        ids = np.array(joined[0].ids, "<u4")
        ends = (4 * (np.flatnonzero(self._ends[ids]) + 1)).tolist()
        if len(ends) != len(words):
            return self._learn_each(words)
        raw = ids.tobytes()
        self._known.update(zip(words, (raw[i:j] for i, j in zip([0, *ends], ends))))

    def ids(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one after the other, and where each text's ids begin and end.

        Words are looked up once per batch of texts: their occurrences are
        numbered by Arrow, and the ids are gathered by those numbers.
        """
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        encoded = split.flatten().dictionary_encode()
        words, numbers = encoded.dictionary.to_pylist(), encoded.indices.to_numpy()
        if len(self._known) > KNOWN_WORDS:
            self._older, self._known = self._known, {}
        self._known.update({w: self._older[w] for w in words if w in self._older})
        if new := {w for w in words if w not in self._known}:
            self._learn(new)
        found = [self._known[w] for w in words]
        flat = np.frombuffer(b"".join(found), "<u4")
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        begins = np.cumsum(lengths) - lengths
        counts = lengths[numbers]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = flat[np.repeat(begins[numbers] - ends[:-1], counts) + np.arange(ends[-1])]
        offsets = split.offsets.to_numpy()
        return ids, ends[offsets - offsets[0]]

    def _learn(self, new: set[str]) -> None:
        closed = [w for w in new if w[-1:] in STOPS and w[:-1].isalpha()]
        new = new.difference(closed).union([w[:-1] for w in closed], STOPS if closed else ())
        plain, other = [w for w in new if w.isalpha()], [w for w in new if not w.isalpha()]
        for words, learn in ((plain, self._learn_together), (other, self._learn_each)):
            for at in range(0, len(words), LEARNED_WORDS):
                learn(words[at:at + LEARNED_WORDS])
        self._known.update((w, self._known[w[:-1]] + self._known[w[-1]]) for w in closed)


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in slices of about ``SLICE_BYTES`` of text, of one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
    slices = np.cumsum(sizes) // SLICE_BYTES
    edges = [0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), len(sizes)]
    return (batch.slice(i, j - i) for i, j in zip(edges, edges[1:]) if j > i)


def tokenize_pieces(docs: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text",
                    length: int = SEQUENCE_TOKENS, end_token: int = END_OF_DOCUMENT) -> DataFrame:
    """Documents as pieces of at most ``length`` tokens, each document closed by ``end_token``.

    Columns: doc_id, piece (from 0), start (tokens of the document before the
    piece), length, ids (little-endian unsigned 32-bit token ids).  Null and
    empty texts are one piece that holds the end token alone.  Repeated rows
    are documents of their own; other columns are left out.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        tokenizer = _tokenizer(tokenizer_path)
        names = ["doc_id", "piece", "start", "length", "ids"]
        end = end_token.to_bytes(4, "little")
        for batch in (part for whole in batches for part in _slices(whole)):
            rows = []
            all_ids, bounds = tokenizer.ids(pc.fill_null(batch.column(1), ""))
            for key, start, stop in zip(batch.column(0).to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                ids = all_ids[start:stop].tobytes() + end
                rows += [(key, i, at, min(length, len(ids) // 4 - at), ids[4 * at:4 * (at + length)])
                         for i, at in enumerate(range(0, len(ids) // 4, length))]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names) \
                if rows else pa.RecordBatch.from_arrays([pa.array([], t) for t in types], names=names)
    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary"))


def best_fit(lengths: np.ndarray, capacity: tuple[int, int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of every piece, longest pieces placed first.

    ``capacity`` limits the tokens, pieces and squared lengths of a sequence.
    Of the open sequences that can take a piece in all three dimensions, it
    goes where the residual vector left behind, in shares of the capacities,
    has the smallest norm.  A sequence that can take no remaining piece is
    closed.  A piece that alone exceeds a capacity gets a sequence of its own.
    """
    full = np.array(capacity, float)
    order = np.argsort(-lengths, kind="stable")
    shortest = lengths.min() if len(lengths) else 0
    least = np.array([shortest, 1, shortest ** 2], float)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_ids, residual = np.zeros(0, np.int64), np.zeros((0, 3))
    used: list[int] = []
    for item in order:
        size = int(lengths[item])
        need = np.array([size, 1, size * size], float)
        left = residual - need
        fits = np.flatnonzero((left >= 0).all(axis=1))
        if len(fits):
            shares = left[fits] / full
            slot = fits[np.argmin((shares * shares).sum(axis=1))]
            residual[slot] = left[slot]
            at = open_ids[slot]
        else:
            at = len(used)
            used.append(0)
            slot = len(open_ids)
            open_ids, residual = np.append(open_ids, at), np.vstack([residual, full - need])
        sequence[item], offset[item] = at, used[at]
        used[at] += size
        if (residual[slot] < least).any():
            open_ids, residual = np.delete(open_ids, slot), np.delete(residual, slot, axis=0)
    return sequence, offset


def pack_pieces(pieces: DataFrame, length: int = SEQUENCE_TOKENS, max_pieces: int = SEQUENCE_TOKENS,
                max_attention: int = SEQUENCE_TOKENS ** 2) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` (the place in the sequence, gapless from 0).

    ``pieces`` needs the columns doc_id, piece and ``length``; all its columns
    are kept.  Pieces are dealt into groups of about ``PIECES_PER_GROUP`` by a
    hash and each group is packed by one task, so that a group leaves at most
    its last sequences partly filled, whatever the size of the table.
    """
    groups = max(1, round(pieces.count() / PIECES_PER_GROUP))
    schema = pieces.drop("sequence_id", "offset").schema.add("sequence_id", "long").add("offset", "long")
    capacity = (length, max_pieces, max_attention)

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        number = int(group.pop("_group").iloc[0])
        group = group.sort_values(["doc_id", "piece"], kind="stable")
        sequence, offset = best_fit(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=sequence * groups + number, offset=offset)
    dealt = pieces.drop("sequence_id", "offset").withColumn(
        "_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(pack, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Pieces of all documents with their checksums and places in training sequences."""
    pieces = tokenize_pieces(docs, tokenizer_path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(write_table(pieces, new_run_dir(docs.sparkSession, "pieces")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, by the tokenizer in ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), path)
