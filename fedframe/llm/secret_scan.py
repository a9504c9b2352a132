"""Secrets in texts, found by regular expressions behind a trigram index.

From each expression the trigrams are derived that every match must hold, as a
Boolean query.  Each block of texts gets an inverted index of the trigrams that
the queries ask for; postings are intersected and joined by the query, and only
the texts left are searched by the expression.  An expression without such
trigrams searches all texts.  The index lives as long as its block does: a lasting
one would have to bring its postings back together with the texts by a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from re import _constants as node, _parser as parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fedframe.session import read_table


class Rule(NamedTuple):
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: bytes
    group: int = 0
    least: int = 0


#: The first three are general; the others follow the published formats of widely used keys and tokens.
RULES = (
    Rule("assign", rb"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", rb"AKIA[A-Z0-9]{16,}"),
    Rule("hex", rb"[0-9a-f]{24,}"),
    Rule("private_key", rb"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("code_host", rb"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", rb"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", rb"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
BASE_KINDS = ("assign", "access", "hex")

#: One alternative of each condition must be present, with all of its trigrams.
Query = list[set[frozenset[int]]]

MOST_STRINGS = 64
PART_BYTES = 1 << 20
LOWER = np.array([ord(chr(b).lower()) if b < 128 else b for b in range(256)], np.uint32)


def _strings(op, value) -> set[bytes] | None:
    """All strings that a part of an expression can match, in lower case; None if they are many."""
    found: set[bytes] | None = None
    if op is node.LITERAL:
        found = {bytes([value]).lower()}
    elif op is node.AT:
        found = {b""}
    elif op is node.IN and all(kind in (node.LITERAL, node.RANGE) for kind, _ in value):
        spans = [(v, v) if kind is node.LITERAL else v for kind, v in value]
        found = {bytes([c]).lower() for low, high in spans for c in range(low, high + 1)}
    elif op is node.SUBPATTERN:
        found = _joined([_strings(*part) for part in value[-1]])
    elif op is node.BRANCH:
        ways = [_joined([_strings(*part) for part in way]) for way in value[1]]
        found = None if None in ways else set().union(*ways)
    elif op in (node.MAX_REPEAT, node.MIN_REPEAT) and value[1] <= 1:
        once = _joined([_strings(*part) for part in value[2]])
        found = once if once is None or value[0] else once | {b""}
    return found if found is not None and len(found) <= MOST_STRINGS else None


def _joined(parts: list[set[bytes] | None]) -> set[bytes] | None:
    joined = {b""}
    for part in parts:
        if part is None or len(joined) * len(part) > MOST_STRINGS:
            return None
        joined = {a + b for a in joined for b in part}
    return joined


def _trigrams(string: bytes) -> frozenset[int]:
    return frozenset(int.from_bytes(string[i:i + 3], "big") for i in range(len(string) - 2))


def _required(parts) -> Query:
    """What must be in every text that matches a sequence of parts."""
    query: Query = []
    runs = [{b""}]
    for op, value in parts:
        strings = _strings(op, value)
        longer = _joined([runs[-1], strings])
        if longer is not None:
            runs[-1] = longer
            continue
        runs.append(strings or {b""})
        if strings is None and (op is node.SUBPATTERN or op in (node.MAX_REPEAT, node.MIN_REPEAT) and value[0]):
            query += _required(value[-1])
        elif strings is None and op is node.BRANCH:
            ways = [_required(way) for way in value[1]]
            query += [set().union(*(way[0] for way in ways))] if all(ways) else []
    return query + [{_trigrams(s) for s in run} for run in runs if min(map(len, run)) >= 3]


def trigram_query(pattern: bytes) -> Query:
    """The trigrams (three lower-case bytes as a number) without which ``pattern`` cannot match."""
    return _required(parser.parse(pattern))


def postings(texts: pa.LargeBinaryArray, wanted: np.ndarray) -> dict[int, np.ndarray]:
    """For each trigram marked in ``wanted``, the numbers of the texts that hold it.

    A trigram that only arises where two texts touch counts for the first one;
    the search that follows does not find it there.
    """
    index = {int(t): [np.zeros(0, np.int64)] for t in np.flatnonzero(wanted)}
    _, ends, content = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(content or b"", np.uint8)[:ends[-1]]
    for at in range(int(ends[0]), len(data) - 2, PART_BYTES):
        part = LOWER[data[at:at + PART_BYTES + 2]]
        trigrams = part[:-2] << 16 | part[1:-1] << 8 | part[2:]
        places = np.flatnonzero(wanted[trigrams])
        trigrams, rows = trigrams[places], np.searchsorted(ends, places + at, side="right") - 1
        for trigram in np.unique(trigrams):
            index[int(trigram)].append(np.unique(rows[trigrams == trigram]))
    return {trigram: np.unique(np.concatenate(rows)) for trigram, rows in index.items()}


def candidates(query: Query, index: dict[int, np.ndarray], n_texts: int) -> np.ndarray:
    """Numbers of the texts that satisfy ``query``; all of them for an empty one."""
    rows = np.arange(n_texts)
    for condition in query:
        ways = [reduce(np.intersect1d, [index[t] for t in way]) for way in condition]
        rows = np.intersect1d(rows, reduce(np.union1d, ways))
    return rows


def _in_characters(text: bytes, spans: list[tuple]) -> list[tuple]:
    """Spans (start, end, …) of a UTF-8 text, counted in characters instead of bytes."""
    if text.isascii():
        return spans
    places, at, count = {}, 0, 0
    for place in sorted({p for span in spans for p in span[:2]}):
        count += len(text[at:place].decode())
        at, places[place] = place, count
    return [(places[start], places[end], *rest) for start, end, *rest in spans]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """(doc_id, spans) of every document; a span has a kind, a start and an end (exclusive) in characters.

    Matches of one kind never overlap; those of different kinds may.  Spans are
    sorted by start, then in the order of ``rules``.  Null and empty texts have
    none, repeated rows give equal rows, and other columns are left out.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    asked = sorted({t for query in queries for condition in query for way in condition for t in way})
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.zeros(1 << 24, bool)
        wanted[asked] = True
        patterns = [re.compile(rule.pattern) for rule in rules]
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            index = postings(texts, wanted)
            found: dict[int, list[tuple]] = {}
            for number, (rule, pattern, query) in enumerate(zip(rules, patterns, queries)):
                for row in candidates(query, index, len(texts)).tolist():
                    for match in pattern.finditer(texts[row].as_py() or b""):
                        if len(match[rule.group]) >= rule.least:
                            found.setdefault(row, []).append((*match.span(), number))
            spans: list[list[dict]] = [[] for _ in range(len(texts))]
            for row, matched in found.items():
                matched = sorted(_in_characters(texts[row].as_py(), matched), key=lambda m: (m[0], m[2]))
                spans[row] = [{"kind": rules[n].kind, "start": start, "end": end} for start, end, n in matched]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, spans_type)], names=["doc_id", "spans"])
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text")).mapInArrow(
        scan, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets of the general kinds each document holds, and where all of them are."""
    found = find_secrets(read_table(spark, data_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *[count(kind) for kind in BASE_KINDS],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
