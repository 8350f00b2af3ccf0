"""Find passwords, tokens and keys in texts, so that they can be removed before training.

Rules find credentials by the words before them or by a fixed form. What they find teaches a grammar per kind how such
strings look, and another grammar learns how other long strings look. Strings that no rule covers are reported when a
credential grammar explains them far better.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcast.llm.automata import Grammar, Tables
from shiftcast.session import materialize, ship_package

_NAMED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]"""
#: Kind: the pattern, the group that holds the credential, and its smallest length.
RULES = {
    "assign": (re.compile(_NAMED + r"""\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A), 1, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}"), 0, 24),
}
_MAY_HOLD = {"assign": _NAMED, "access": "AKIA", "hex": "[0-9a-f]{24}"}  # for a quick search of all texts
MIN_CANDIDATE = 16
_CANDIDATE = re.compile(rf"[A-Za-z0-9+/_.=-]{{{MIN_CANDIDATE},}}+")
MIN_ODDS = 15.0
TRAIN_CREDENTIALS, TRAIN_OTHERS, TRAIN_LENGTH = 500, 2_000, 256

_SPAN = "start: long, kind: int, end: long"
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("value", pa.string())])


def spans_by_rule(text: str, kinds: list[int]) -> list[tuple[int, int, int, str]]:
    """Start, kind (place in ``RULES``), end and credential of every match; ends are exclusive."""
    rules = list(RULES.values())
    return sorted((m.start(), k, m.end(), m[rules[k][1]]) for k in kinds for m in rules[k][0].finditer(text)
                  if len(m[rules[k][1]]) >= rules[k][2])


def other_strings(text: str, spans: list[tuple[int, int, int, str]]) -> list[tuple[int, int, int, str]]:
    """Long strings of the characters that credentials have, outside the given spans."""
    found, i, reached = [], 0, 0
    for m in _CANDIDATE.finditer(text):
        while i < len(spans) and spans[i][0] < m.end():
            reached = max(reached, spans[i][2])
            i += 1
        if reached <= m.start():
            found.append((m.start(), 0, m.end(), m[0]))
    return found


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = pc.fill_null(batch.column("text"), "")
        may = [pc.match_substring_regex(text, pattern=p).to_numpy(zero_copy_only=False) for p in _MAY_HOLD.values()]
        long = pc.match_substring_regex(text, pattern=_CANDIDATE.pattern.rstrip("+")).to_numpy(zero_copy_only=False)
        spans, others = [[] for _ in text], [[] for _ in text]
        for i in np.flatnonzero(np.logical_or.reduce([*may, long])).tolist():
            whole = text[i].as_py()
            spans[i] = spans_by_rule(whole, [k for k, m in enumerate(may) if m[i]])
            others[i] = other_strings(whole, spans[i]) if long[i] else []
        yield pa.record_batch([batch.column("doc_id"), *(_span_lists(x) for x in (spans, others))], ["doc_id", "spans", "others"])


def _span_lists(rows: list[list[tuple[int, int, int, str]]]) -> pa.Array:
    flat = list(zip(*(s for row in rows for s in row))) or [[]] * 4
    fields = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(flat, _SPAN_TYPE)], fields=list(_SPAN_TYPE))
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()), fields)


def learn_formats(found: DataFrame, credentials: int = TRAIN_CREDENTIALS, others: int = TRAIN_OTHERS) -> list[Tables | None]:
    """A grammar per rule, None where it found nothing, and last one for other strings.

    Each learns from at most so many different strings, those with the smallest hashes, of up to ``TRAIN_LENGTH`` characters.
    """
    def learn(column: str, kind: int, most: int) -> Tables | None:
        values = (found.select(F.explode(column).alias("s")).where((F.col("s.kind") == kind) & (F.length("s.value") <= TRAIN_LENGTH))
                  .select("s.value").distinct().orderBy(F.xxhash64("value"), "value").limit(most).collect())
        return Grammar(r[0] for r in values).tables() if values else None
    return [*(learn("spans", k, credentials) for k in range(len(RULES))), learn("others", 0, others) or Grammar([]).tables()]


def likely_kinds(values: pa.Array, formats: list[Tables | None]) -> np.ndarray:
    """For each string the kind of credential that it most likely is, or -1."""
    raw = values.cast(pa.large_binary())
    offsets = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset:raw.offset + len(raw) + 1]
    data = np.frombuffer(raw.buffers()[2] or b"", np.uint8)
    scores = np.stack([f.score(data, offsets) if f else np.full(len(values), -np.inf) for f in formats])
    return np.where(scores[:-1].max(axis=0) - scores[-1] >= MIN_ODDS, scores[:-1].argmax(axis=0), -1)


def find_credentials(docs: DataFrame) -> DataFrame:
    """Find credentials in every text of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id`` and two arrays of spans (``start``, ``kind`` as a place in ``RULES``, ``end``; in code points, ends
    exclusive, in that order): ``by_rule``, and ``by_format`` for strings outside those that only a grammar found. Null
    and empty texts have none. One row per input row.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    spans = f"array<struct<{_SPAN}, value: string>>"
    found = materialize(docs.select("doc_id", "text").mapInArrow(_search, f"doc_id {kind}, spans {spans}, others {spans}"), "credentials")
    shared = docs.sparkSession.sparkContext.broadcast(learn_formats(found))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others = batch.column("others")
            flat = others.flatten()
            kinds = likely_kinds(flat.field("value"), shared.value)
            credential = kinds >= 0
            fields = [flat.field("start"), pa.array(kinds, pa.int32()), flat.field("end")]
            kept = pa.StructArray.from_arrays([f.filter(pa.array(credential)) for f in fields], ["start", "kind", "end"])
            ends = np.r_[0, np.cumsum(pc.list_value_length(others).to_numpy(zero_copy_only=False))].astype(int)
            offsets = pa.array(np.r_[0, np.cumsum(credential)][ends], pa.int32())
            yield pa.record_batch([batch.column("doc_id"), batch.column("spans"), pa.ListArray.from_arrays(offsets, kept)],
                                  ["doc_id", "spans", "by_format"])

    judged = found.mapInArrow(judge, f"doc_id {kind}, spans {spans}, by_format array<struct<{_SPAN}>>")
    return judged.select("doc_id", F.transform("spans", lambda s: F.struct(s["start"], s["kind"], s["end"])).alias("by_rule"), "by_format")
