"""Texts rearranged for fill-in-the-middle training, and restored exactly.

A text is cut twice between tokens, which gives a prefix, a middle and a suffix.
Sentinels are inserted at the cuts, and neighbouring blocks are exchanged inside
one buffer by three reversals: each block by itself, then both together.  The
same exchange undoes it.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fedframe.session import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SEED = 1
PLAIN_FROM = 90
SUFFIX_FIRST_BELOW = 20
PART_BYTES = 1 << 20
LETTERS = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
CONTINUES = (np.arange(256) & 0xC0) == 0x80


def token_starts(text: np.ndarray) -> np.ndarray:
    """Which bytes of a UTF-8 text start a token: a run of the letters A-Z and a-z, or any other character."""
    letters = LETTERS[text]
    starts = ~letters & ~CONTINUES[text]
    starts[:1] |= letters[:1]
    starts[1:] |= letters[1:] & ~letters[:-1]
    return starts


def place_of(starts: np.ndarray, number: int) -> int:
    """Where token ``number`` starts; the end of the text for the number of all tokens."""
    for at in range(0, len(starts), PART_BYTES):
        part = starts[at:at + PART_BYTES]
        count = int(np.count_nonzero(part))
        if number < count:
            return at + int(np.flatnonzero(part)[number])
        number -= count
    return len(starts)


def characters(text: np.ndarray) -> int:
    return len(text) - int(np.count_nonzero(CONTINUES[text]))


def _reverse(block: np.ndarray) -> None:
    half = len(block) // 2
    head = block[:half][::-1].copy()
    block[:half] = block[len(block) - half:][::-1]
    block[len(block) - half:] = head


def exchange(buffer: bytearray, start: int, boundary: int, end: int) -> None:
    """Exchange the blocks before and after ``boundary`` in place."""
    data = np.frombuffer(buffer, np.uint8)
    _reverse(data[start:boundary])
    _reverse(data[boundary:end])
    _reverse(data[start:end])


def rearrange(text: bytes, first: int, second: int, form: str) -> bytes:
    """``text``, cut at two places, as prefix-suffix-middle (psm) or suffix-prefix-middle (spm)."""
    buffer = bytearray(text)
    buffer[second:second] = SUFFIX
    buffer[first:first] = MIDDLE
    buffer[:0] = PREFIX
    middle, suffix = first + len(PREFIX), second + len(PREFIX + MIDDLE)
    exchange(buffer, middle if form == "psm" else 0, suffix, len(buffer))
    return bytes(buffer)


def restore(output: bytes, form: str) -> bytes:
    """The text that was rearranged into ``output``."""
    if form == "plain":
        return output
    buffer = bytearray(output)
    if form == "psm":
        exchange(buffer, output.index(SUFFIX), output.index(MIDDLE), len(buffer))
    else:
        exchange(buffer, 0, output.index(PREFIX), len(buffer))
    for sentinel in (SUFFIX, MIDDLE, PREFIX):
        at = buffer.index(sentinel)
        del buffer[at:at + len(sentinel)]
    return bytes(buffer)


def form_of(text: bytes, draw: int, order: int) -> str:
    """How a text is written; one that is empty or holds a sentinel of its own stays plain."""
    if not text or draw % 100 >= PLAIN_FROM or any(s in text for s in (PREFIX, SUFFIX, MIDDLE)):
        return "plain"
    return "spm" if order % 100 < SUFFIX_FIRST_BELOW else "psm"


def fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = SEED) -> DataFrame:
    """Every document in the form that its id draws.

    Columns: doc_id, n (tokens), form (plain, psm or spm), prefix_chars and
    middle_chars (null if plain) and output.  Null texts count as empty, rows
    without an id draw as if it were an empty string, repeated rows give equal
    rows, and other columns are left out.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
        for batch in batches:
            columns: list[list] = [[] for _ in names]
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                body = value.as_py() or b""
                digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
                one, other, draw, order = struct.unpack(">4I", digest[:16])
                data = np.frombuffer(body, np.uint8)
                starts = token_starts(data)
                n = int(np.count_nonzero(starts))
                form = form_of(body, draw, order)
                row = (key, n, form, None, None, body)
                if form != "plain":
                    first, second = (place_of(starts, k) for k in sorted((one % (n + 1), other % (n + 1))))
                    row = (key, n, form, characters(data[:first]), characters(data[first:second]),
                           rearrange(body, first, second, form))
                for column, cell in zip(columns, row):
                    column.append(cell)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)
    written = docs.select(F.col(doc_id).cast("long"), F.col(text).cast("binary")).mapInArrow(
        write, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary")
    return written.withColumn("output", F.col("output").cast("string"))


@F.pandas_udf(T.BinaryType())
def restored_text(output: pd.Series, form: pd.Series) -> pd.Series:
    """The original text of each output (binary), from the output and its form alone."""
    return pd.Series([restore(o, f) for o, f in zip(output, form)], dtype=object)


def document_infills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of all documents in their fill-in-the-middle form and of the texts restored from it."""
    written = fill_in_middle(read_table(spark, data_dir, "documents"))
    restored = restored_text(F.col("output").cast("binary"), F.col("form"))
    return written.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                          F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))
